"""Main text extraction for web pages.

Each page is flattened into leaf blocks (``blocks``). A linear-chain conditional random field (``crf``), trained on
labelled pages (``labels``), then classifies each block as main text or boilerplate (``extraction``).
"""

from flowloom.llm.html.extraction import extract_main_text, train_extractor
from flowloom.llm.html.labels import labelled_by_landmarks, labelled_layouts

__all__ = [
    "extract_main_text",
    "labelled_by_landmarks",
    "labelled_layouts",
    "train_extractor",
]
