"""Core data model: attempts, labelled frames and examples.

An *attempt* is a defender's made or missed tackle in a play. A *labelled frame* is a tracking row
for that defender in that play. An *example* is a labelled frame with no missing features, from a
play not nullified by a penalty. Duplicate source rows fan out through the joins.

Only credited defenders' frames can become examples, so all joins are inner joins and the games and
players tables are never read. Both batch and streaming tracking data are supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tacklewise.functions.football import (
    direction_code,
    file_week,
    is_play_not_nullified,
    tackle_class,
)
from tacklewise.functions.parsing import finite, number
from tacklewise.operators.joins import may_have_partner
from tacklewise.operators.repeats import (
    ROW_COUNT_COLUMN,
    CountedRows,
    deduplicate_with_counts,
)
from tacklewise.session import checkpoint, fits_broadcast
from tacklewise.sources.schemas import (
    ATTEMPT_KEY,
    FRAME_KEY,
    NUMERIC_STRING_COLUMNS,
    PLAY_KEY,
)
from tacklewise.sources.tables import read_tables

LABEL = "class"

# Features in modelling table order, grouped by source table.
MOVEMENT_FEATURES = ["dis", "o", "dir"]
PLAY_FEATURES = [
    "quarter",
    "down",
    "yards_to_go",
    "yardline_number",
    "pre_snap_home_score",
    "pre_snap_visitor_score",
    "pass_length",
    "absolute_yardline_number",
    "defenders_in_the_box",
    "pre_snap_home_team_win_probability",
    "pre_snap_visitor_team_win_probability",
]
CREDIT_FEATURES = ["assist", "forced_fumble"]
FEATURES = ["play_direction", *MOVEMENT_FEATURES, *PLAY_FEATURES, *CREDIT_FEATURES]

# Output columns of the modelling table. Numeric string columns are stored in single precision.
STORED_FEATURES = [
    f"float({name}) AS {name}" if name in NUMERIC_STRING_COLUMNS else name
    for name in FEATURES
]
STORED_COLUMNS = [*STORED_FEATURES, LABEL]

# Frames within a play are nearly identical, so hold out entire plays to avoid data leakage.
HOLDOUT_PLAY_PREDICATE = "play_id % 5 = 0"

EXAMPLE_SOURCES = ("tracking", "plays", "tackles")


class NoExamplesError(ValueError):
    """Raised when cleaning leaves no examples for balancing or training."""


def cast_to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to finite numbers or null, parsing strings and preserving integers."""
    converters = {"string": number, "double": finite, "float": finite}
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {c: converters[dtypes[c]](c) for c in columns if dtypes[c] in converters}
    )


def with_week(tracking_df: DataFrame) -> DataFrame:
    """Add a ``week`` column parsed from each row's source file name."""
    return tracking_df.withColumn("week", file_week())


def label_attempts(tackles_df: DataFrame) -> DataFrame:
    """Filter tackle credits to made or missed tackles and add the class label."""
    return tackles_df.filter("tackle = 1 OR missed_tackle = 1").withColumn(
        LABEL, tackle_class()
    )


def deduplicate_attempts(tackles_df: DataFrame) -> DataFrame:
    """Deduplicate attempts by key and label, keeping a row count, to avoid join fan-out."""
    return deduplicate_with_counts(
        label_attempts(tackles_df).selectExpr(*ATTEMPT_KEY, LABEL)
    )


def join_frames_to_credits(
    tracking_df: DataFrame,
    credits_df: DataFrame,
    plays_df: DataFrame | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Inner join tracking rows to ``credits_df`` and, if provided, ``plays_df``.

    If credits and plays can be broadcast, tracking is not shuffled. Otherwise they are joined to
    each other first, their join keys prefilter the tracking scan, and the remaining rows are
    shuffled once.

    ``in_parts`` forces the shuffle join regardless of size. Use it when many actions read the
    result in chunks, as each would otherwise rebroadcast all credits and plays via the driver.
    """

    def join_plays(df: DataFrame) -> DataFrame:
        return df if plays_df is None else df.join(plays_df, PLAY_KEY)

    if (
        not in_parts
        and fits_broadcast(credits_df)
        and (plays_df is None or fits_broadcast(plays_df))
    ):
        return join_plays(tracking_df.join(credits_df, ATTEMPT_KEY))
    lookup_df = checkpoint(join_plays(credits_df))
    prefiltered_df = tracking_df.filter(
        may_have_partner(lookup_df, ATTEMPT_KEY, "player_id")
    )
    return prefiltered_df.join(
        lookup_df.hint("merge") if in_parts else lookup_df, ATTEMPT_KEY
    )


def label_frames(tracking_df: DataFrame, tackles_df: DataFrame) -> DataFrame:
    """Return the tracking rows of all attempts, with the tackle credit columns and class label."""
    return join_frames_to_credits(tracking_df, label_attempts(tackles_df))


def build_candidate_examples(
    tracking_df: DataFrame, plays_df: DataFrame, tackles_df: DataFrame
) -> DataFrame:
    """Return keys, nullable features and labels for the labelled frames of non-nullified plays."""
    return _join_features(tracking_df, _prepare_valid_plays(plays_df), tackles_df)


def build_examples(
    tracking_df: DataFrame,
    plays_df: DataFrame,
    tackles_df: DataFrame,
    extra_columns: Sequence[str] = (),
    in_parts: bool = False,
) -> DataFrame:
    """Return candidate examples with no missing features, passing through ``extra_columns``.

    See ``join_frames_to_credits`` for ``in_parts``.
    """
    complete_plays_df = _prepare_valid_plays(plays_df).dropna(subset=PLAY_FEATURES)
    # A single predicate on columns from both sides stays above the joins, so only labelled frames
    # are parsed. A predicate on tracking columns alone would be pushed down to every tracking row.
    return _join_features(
        tracking_df, complete_plays_df, tackles_df, extra_columns, in_parts
    ).dropna(subset=FEATURES)


def read_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the tables in ``source_dir`` and return one row per example."""
    return build_examples(*read_tables(spark, source_dir, *EXAMPLE_SOURCES))


def build_weighted_examples(
    tracking_df: DataFrame, plays_df: DataFrame, tackles_df: DataFrame
) -> DataFrame:
    """Build examples with duplicate tackle credits collapsed into a ``source_rows`` weight."""
    return build_examples(
        tracking_df, plays_df, deduplicate_with_counts(tackles_df), [ROW_COUNT_COLUMN]
    )


def build_counted_examples(
    tracking_df: DataFrame, plays_df: DataFrame, tackles_df: DataFrame
) -> CountedRows:
    """Materialise the weighted examples once for reuse in sampling and training."""
    return CountedRows.stored(
        build_weighted_examples(tracking_df, plays_df, tackles_df), FRAME_KEY, LABEL
    )


def read_counted_examples(spark: SparkSession, source_dir: str) -> CountedRows:
    """Read the tables in ``source_dir`` and apply ``build_counted_examples``."""
    return build_counted_examples(*read_tables(spark, source_dir, *EXAMPLE_SOURCES))


def require_examples(examples: CountedRows) -> CountedRows:
    """Raise ``NoExamplesError`` on empty input, so a job fails before overwriting any output."""
    if not examples.row_count:
        raise NoExamplesError(
            "No example is left after cleaning: no tracking frame belongs to a made or missed"
            " tackle in a play that stood and has all features."
        )
    return examples


def _prepare_valid_plays(plays_df: DataFrame) -> DataFrame:
    return cast_to_numeric(plays_df.filter(is_play_not_nullified()), PLAY_FEATURES)


def _join_features(
    tracking_df: DataFrame,
    plays_df: DataFrame,
    tackles_df: DataFrame,
    extra_columns: Sequence[str] = (),
    in_parts: bool = False,
) -> DataFrame:
    play_features_df = plays_df.selectExpr(
        *PLAY_KEY, *PLAY_FEATURES, *[c for c in extra_columns if c in plays_df.columns]
    )
    frames_df = join_frames_to_credits(
        tracking_df, label_attempts(tackles_df), play_features_df, in_parts
    )
    parsed_df = cast_to_numeric(frames_df, MOVEMENT_FEATURES)
    encoded_df = parsed_df.withColumn("play_direction", direction_code())
    return encoded_df.selectExpr(*FRAME_KEY, *FEATURES, LABEL, *extra_columns)
