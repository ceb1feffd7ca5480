"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Its operators follow three conventions. Null text is treated as
empty. Every input row is treated as a document, even if its id is null or duplicated. An output column overwrites an
input column of the same name, and extra input columns never affect an operator's behaviour.
"""
