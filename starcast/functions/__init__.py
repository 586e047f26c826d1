"""Column expressions that never fail on malformed values, with or without ANSI mode."""
