"""Render conversations for training, with a token-aligned loss mask.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three markers are special tokens, so no
token crosses a text boundary. Inside roles and texts, ``<|`` is escaped as ``<\\|``, and any
``<\\|``, ``<\\\\|`` and so on gains one more backslash. The escaping is reversible and prevents
input text from injecting a marker or any other special token of this form.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    zip_with,
)

from reelstats.functions.columns import record
from reelstats.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    get_value_sizes,
    to_struct_array,
    apply_arrow_udf,
)
from reelstats.llm.bpe import BytePairTokenizer
from reelstats.llm.tables import null_to_empty
from reelstats.operators.joins import join_lookup
from reelstats.operators.ordered import OrderedGroups
from reelstats.workspace import stage

START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
# The part number of a conversation that was not split.
UNSPLIT_PART = 0

_TURN_PATTERN = rf"(?s)\Q{START}\E(.*?)\Q{SEPARATOR}\E(.*?)\Q{END}\E"


class ChatFormat:
    """A chat template and a byte-level BPE tokenizer with the markers added as special tokens."""

    def __init__(
        self,
        tokenizer_path: str | None = None,
        trained_roles: Sequence[str] = ("assistant",),
    ) -> None:
        self.tokenizer = BytePairTokenizer.load(tokenizer_path, MARKERS)
        self._trained_roles = list(trained_roles)

    def apply(self, conversations: DataFrame, max_bytes: int = 2**22) -> DataFrame:
        """Render and tokenize rows of ``conv_id, turn, role, text``.

        The result has ``conv_id``, ``part``, the rendered ``text``, its ``token_ids``, and a
        ``loss_mask`` that is true only for tokens in the trained roles' texts.

        Each conversation produces one row with part ``UNSPLIT_PART``, unless it exceeds
        ``max_bytes``. It is then split at turn boundaries into parts with ascending positive
        numbers, so no task collects an unbounded conversation. Concatenating the parts reproduces
        its text, ids and mask exactly.

        Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are
        treated as empty, duplicate rows are kept as repeated turns, and rows with a null id form
        one conversation. Other columns are ignored.
        """
        turn_struct = record(
            unnumbered=col("turn").isNull(),
            turn=col("turn"),
            role=_escape_markers(null_to_empty("role")),
            text=_escape_markers(null_to_empty("text")),
        )
        turns = conversations.select("conv_id", turn_struct.alias("said"))
        sorted_turns = sort_array(collect_list("said")).alias("turns")
        grouped = (
            _assign_conversation_parts(turns, max_bytes)
            .groupBy("conv_id", "part")
            .agg(sorted_turns)
        )

        def build_turn_metadata(turn: Column) -> Column:
            return record(
                turn_bytes=_rendered_byte_length(turn),
                text_bytes=octet_length(turn["text"]),
                is_trained=turn["role"].isin(self._trained_roles),
            )

        rendered = grouped.withColumn(
            "text", array_join(transform("turns", _render_turn), "")
        )
        result_schema = "token_ids array<int>, loss_mask array<boolean>"
        encoded = apply_arrow_udf(
            self._encode, result_schema, "text", transform("turns", build_turn_metadata)
        )
        return rendered.withColumn("tokens", encoded).select(
            "conv_id", "part", "text", "tokens.*"
        )

    @staticmethod
    def turns(text: Column | str = "text") -> Column:
        """Parse a rendered conversation into the unescaped ``role`` and ``text`` of each turn."""
        roles, texts = (
            regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
        )
        return zip_with(
            roles,
            texts,
            lambda x, y: record(role=_unescape_markers(x), text=_unescape_markers(y)),
        )

    def trained_texts(
        self,
        token_ids: Column | str = "token_ids",
        loss_mask: Column | str = "loss_mask",
    ) -> Column:
        """Decode and unescape each contiguous span of tokens where the loss mask is true."""
        spans = apply_arrow_udf(
            self._decode_masked, "array<string>", token_ids, loss_mask
        )
        return transform(spans, _unescape_markers)

    def _encode(self, texts: pa.Array, turn_metadata: pa.ListArray) -> pa.StructArray:
        """Encode each conversation once and build its loss mask from the token byte offsets."""
        token_ids, token_offsets = self.tokenizer.encode_with_offsets(texts)
        turn_bytes, text_bytes, is_trained = map(
            np.asarray, turn_metadata.flatten().flatten()
        )
        span_ends = lengths_to_offsets(turn_bytes)[1:][is_trained] - len(END)
        first_tokens = token_offsets.searchsorted(span_ends - text_bytes[is_trained])
        mask = np.zeros(len(token_offsets) - 1, bool)
        mask[
            concat_ranges(
                first_tokens, token_offsets.searchsorted(span_ends) - first_tokens
            )
        ] = True
        return to_struct_array(
            token_ids=token_ids, loss_mask=to_list_array(mask, token_ids.offsets)
        )

    def _decode_masked(
        self, token_ids: pa.ListArray, masks: pa.ListArray
    ) -> pa.ListArray:
        # The loss mask is always false for markers, so no span crosses a row boundary.
        mask = np.asarray(masks.flatten())
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        spans = to_list_array(
            token_ids.flatten().filter(mask), lengths_to_offsets(ends - starts)
        )
        row_offsets = starts.searchsorted(lengths_to_offsets(get_value_sizes(masks)))
        return to_list_array(self.tokenizer.decode_lists(spans), row_offsets)


def _escape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _render_turn(turn: Column) -> Column:
    return concat(lit(START), turn["role"], lit(SEPARATOR), turn["text"], lit(END))


def _rendered_byte_length(turn: Column) -> Column:
    return (
        octet_length(turn["role"]) + octet_length(turn["text"]) + sum(map(len, MARKERS))
    )


def _assign_conversation_parts(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Add a ``part`` column that splits oversized conversations by each turn's byte offset."""
    sized_turns = turns.withColumn("bytes", _rendered_byte_length(col("said")))
    totals = sized_turns.groupBy("conv_id").agg(F.sum("bytes").alias("total"))
    oversized = stage(totals.where(col("total") > max_bytes).select("conv_id"))
    unsplit_turns = turns.withColumn("part", lit(UNSPLIT_PART).cast("long"))
    if oversized.isEmpty():
        return unsplit_turns
    ordered_turns = OrderedGroups.of(
        join_lookup(sized_turns, oversized, ["conv_id"], "semi"), ["conv_id"], "said"
    )
    part = floor(col("bytes_before") / max_bytes) + 1
    split_turns = ordered_turns.with_totals("bytes").rows.select(
        "conv_id", "said", part.alias("part")
    )
    return join_lookup(unsplit_turns, oversized, ["conv_id"], "anti").unionByName(
        split_turns
    )
