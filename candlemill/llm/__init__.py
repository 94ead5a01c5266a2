"""Text preprocessing for LLM training: filtering, deduplication, redaction, tokenization, packing.

Operators take a DataFrame of documents with a ``text`` column. Cross-document operators also
require a ``doc_id`` column. Unless documented otherwise:

* null text is treated as an empty string, and empty input produces empty output;
* each row is a separate document, even if its ``doc_id`` is null or the row is an exact duplicate;
* output columns overwrite input columns of the same name, and other columns have no effect.
"""

from candlemill.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)
