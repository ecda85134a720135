"""Small synthetic corpora and reference implementations of logic shared by the operators."""

import random
import re
import string
import zlib

from pyspark.sql.functions import lit

from reelstats.llm.tables import DOCUMENTS, LABELS
from tests.support import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  two",
    "É é ÉCOLE   a b 漢字。😀 x\x00y\x1c",
    "tie tie tie tie tie tie tie tie tie tie",
    "line\nline\nline \n\n \n \nline\r\nline",
]
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st", "ré")
]


def prose(seed, n_words):
    """Generate a text of ``n_words`` random words from the synthetic vocabulary."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` random words replaced by out-of-vocabulary words."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


def split_words(text, lower=False):
    """Split ``text`` on ASCII whitespace, optionally lowercasing A-Z."""
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def get_fold(doc_id, n_folds):
    """Return a document's holdout fold: the CRC32 of its ID modulo ``n_folds``."""
    return zlib.crc32(str(doc_id).encode()) % n_folds


def documents(spark, texts, n_partitions=3):
    """Build a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    pairs = (
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    )
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in pairs
    ]
    return make_dataframe(spark, rows, DOCUMENTS).repartition(n_partitions)


def labels(spark, column, values):
    """Build a labels DataFrame with ``values`` in ``column`` and document IDs starting at 0."""
    return make_dataframe(
        spark, ({"doc_id": i, column: x} for i, x in enumerate(values)), LABELS
    )


def with_conflicting_columns(df, *names):
    """Add columns to ``df`` whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in names})
