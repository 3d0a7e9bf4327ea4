"""Operators that turn a large raw corpus into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
* Texts of any length are processed without truncation, and empty input produces empty output.
* An output column overwrites any input column of the same name. Other input columns never
  conflict with an operator, regardless of their names.
* Intermediate results are written to shared storage, so losing an executor only reruns its tasks.
"""
