"""Pure DataFrame operators: conforming, marts, quality rules and analyses."""
