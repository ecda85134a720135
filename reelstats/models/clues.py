"""Feature extraction and the train/holdout split for the predictive models.

Each column is converted to categorical features, such as a summary term, a director or a vote
count bucket. Models are tables of per-feature statistics, built by aggregation and applied by a
join. Most features are hashed into a fixed number of buckets, so their table is bounded and can be
broadcast. Directors have too high a cardinality for that, but there are few per film, so they use
a shuffle join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    pmod,
    transform,
    xxhash64,
)

from reelstats.functions.columns import replace_nan_with_null
from reelstats.functions.lists import split_distinct
from reelstats.functions.text import text_units
from reelstats.operators.joins import join_lookup
from reelstats.workspace import stage

# Rows whose id is a multiple of this are held out for evaluation.
HOLDOUT_MODULUS = 5
# Default number of hash buckets for summary terms; use more for a larger vocabulary.
TERM_HASH_BUCKETS = 2**17

_MAX_FEATURE_SPECS = 8
# Broadcast threshold for a model, in buckets times statistics (about 50 MB at most).
_MAX_BROADCAST_CELLS = 10_000_000


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for extracting features from one column.

    A feature's statistics are smoothed with ``prior_rows`` average rows to limit the influence of
    rare features. The strength varies by column, since a single film is strong evidence about a
    director but weak evidence about a word.
    """

    column: str
    prior_rows: float
    slots: int | None
    extract: Callable[[Column], Column]

    def clues(self, spec_index: int) -> Column:
        """Return the row's distinct feature ids, with ``spec_index`` encoded in the low bits."""

        def encode(value: Column) -> Column:
            bucket = pmod(xxhash64(value), lit(self.slots or 2**60))
            return bucket * _MAX_FEATURE_SPECS + spec_index

        encoded = transform(self.extract(col(self.column)), encode)
        return coalesce(array_distinct(encoded), array())


def _extract_names(packed: Column) -> Column:
    return split_distinct(lower(F.replace(packed, lit(" "))))


def _make_bucketizer(width: float) -> Callable[[Column], Column]:
    return lambda value: array(floor(value / width).cast("string"))


def _bucketize_votes(votes: Column) -> Column:
    return _make_bucketizer(1)(log1p(votes))


FEATURE_SPECS = (
    FeatureSpec("summary", prior_rows=40, slots=TERM_HASH_BUCKETS, extract=text_units),
    FeatureSpec("directors", prior_rows=2, slots=None, extract=_extract_names),
    FeatureSpec("genres", prior_rows=10, slots=2**12, extract=_extract_names),
    FeatureSpec("countries", prior_rows=10, slots=2**12, extract=_extract_names),
    FeatureSpec("year", prior_rows=10, slots=2**12, extract=_make_bucketizer(5)),
    FeatureSpec(
        "rating_score", prior_rows=10, slots=2**12, extract=_make_bucketizer(1)
    ),
    FeatureSpec("rating_count", prior_rows=5, slots=2**12, extract=_bucketize_votes),
    FeatureSpec(
        "runtime_minutes", prior_rows=10, slots=2**12, extract=_make_bucketizer(15)
    ),
)


@dataclass(frozen=True)
class Examples:
    """Staged catalogue rows with ``row_id, movie_id, known, is_training`` and their features."""

    rows: DataFrame
    kinds: tuple[FeatureSpec, ...]

    @classmethod
    def of(
        cls, movies: DataFrame, target: str, label: Column, term_buckets: int
    ) -> "Examples":
        """Build examples for predicting the ``target`` column; ``label`` gives its valid values."""
        all_specs = (
            replace(x, slots=term_buckets) if x.column == "summary" else x
            for x in FEATURE_SPECS
        )
        specs = tuple(spec for spec in all_specs if spec.column != target)
        bucketed = (spec.clues(index) for index, spec in enumerate(specs) if spec.slots)
        unbucketed = (
            spec.clues(index) for index, spec in enumerate(specs) if not spec.slots
        )
        is_held_out = (col("movie_id") % HOLDOUT_MODULUS).eqNullSafe(0)
        examples = replace_nan_with_null(movies).select(
            monotonically_increasing_id().alias("row_id"),
            "movie_id",
            label.alias("known"),
            (label.isNotNull() & ~is_held_out).alias("is_training"),
            concat(*bucketed).alias("slotted"),
            concat(*unbucketed).alias("unslotted"),
        )
        return cls(stage(examples), specs)

    @property
    def training(self) -> DataFrame:
        """The training rows."""
        return self.rows.where("is_training")

    @property
    def to_predict(self) -> DataFrame:
        """The held-out and unlabelled rows."""
        return self.rows.where(~col("is_training"))

    @property
    def slots(self) -> int:
        """The total number of hash buckets across all feature specs."""
        return sum(spec.slots or 0 for spec in self.kinds)

    @property
    def kind(self) -> Column:
        """The index into ``kinds`` for the feature id in the ``clue`` column."""
        return (col("clue") % _MAX_FEATURE_SPECS).cast("int")

    @property
    def prior_rows(self) -> Column:
        """The smoothing strength (``prior_rows``) for the feature id in the ``clue`` column."""
        return get(lit([float(spec.prior_rows) for spec in self.kinds]), self.kind)


@dataclass(frozen=True)
class Predictions:
    """A model's predictions for all non-training rows, and one row of evaluation metrics."""

    rows: DataFrame
    evaluation: DataFrame


def compute_feature_statistics(
    df: DataFrame,
    training_df: DataFrame,
    aggregates: Sequence[Column],
    num_buckets: int,
) -> DataFrame:
    """Explode ``df`` to one row per feature (``clue``) and join its training ``statistics``.

    ``statistics`` is an array of the numeric ``aggregates`` over the feature's training rows.
    Features that do not occur in ``training_df`` are dropped.
    """
    joined_dfs = []
    for features_col in ("slotted", "unslotted"):
        exploded = ["*", explode(features_col).alias("clue")]
        statistics = array(*aggregates).cast("array<float>").alias("statistics")
        model = training_df.select(*exploded).groupBy("clue").agg(statistics)
        if (
            features_col == "slotted"
            and num_buckets * len(aggregates) <= _MAX_BROADCAST_CELLS
        ):
            model = broadcast(model)
        joined_dfs.append(join_lookup(df.select(*exploded), model, ["clue"]))
    return joined_dfs[0].union(joined_dfs[1])
