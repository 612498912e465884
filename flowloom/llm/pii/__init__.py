"""PII detection and redaction using only native Spark expressions.

High-recall patterns generate overlapping candidate spans (``candidates``). Gradient-boosted trees (``boosting``),
trained on labelled sentences (``examples``), score each span from its format and context, and calibrated thresholds
select the spans to redact (``redaction``).
"""

from flowloom.llm.pii.examples import labelled_sentences
from flowloom.llm.pii.redaction import PiiModel, find_pii, redact_pii, train_pii_model

__all__ = [
    "PiiModel",
    "find_pii",
    "labelled_sentences",
    "redact_pii",
    "train_pii_model",
]
