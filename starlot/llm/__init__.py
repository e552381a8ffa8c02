"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and file formats.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Reporting operators ignore all other
columns and filtering operators pass them through unchanged, so input and result column names cannot collide.
``starlot.llm.queries`` applies each operator to a directory of tables. The rest of the library does not depend on this
package.
"""
