"""Column expressions for time handling, parsing, text cleaning and polarity. None of them shuffles or reads data."""
