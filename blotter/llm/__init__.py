"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this subpackage. All of its operators follow these rules:

* Null text is treated as an empty string, and text is never truncated. Invalid UTF-8 bytes are treated as the
  Unicode replacement character.
* Every input row produces a result, including rows with null or duplicate IDs. Empty input produces empty output.
* Other columns pass through unchanged, whatever their names, unless an output column of the same name replaces them.
"""
