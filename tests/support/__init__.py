"""Hand-written test inputs and naive reference implementations used to verify the library."""
