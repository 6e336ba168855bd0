"""Feature standardisation and principal component analysis (PCA)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacklewise.functions.vectors import double_array

COMPONENT_COUNT = 10

# The default input column of MLlib estimators, and the intermediate columns used to build it.
FEATURES_COL = "features"
ASSEMBLED_COL = "assembled"
SCALED_COL = "scaled"

# Correlation matrix eigenvalues below this threshold are treated as rounding error.
RANK_TOLERANCE = 1e-11

# An explained variance ratio above this cannot be rounding error, so the rank check is skipped.
SIGNIFICANT_VARIANCE_RATIO = 1e-9


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA pipeline. Projections are not centred unless the inputs are."""

    model: PipelineModel
    is_fitted: bool

    @property
    def loadings(self) -> np.ndarray:
        """The unit-length principal axes, with one row per feature and one column per component."""
        return self.model.stages[-1].pc.toArray()

    @property
    def explained_shares(self) -> np.ndarray:
        """The explained variance ratio of each component; all 0 if the total variance is 0."""
        return np.nan_to_num(self.model.stages[-1].explainedVariance.toArray())

    def project(self, df: DataFrame) -> DataFrame:
        """Add the PCA projection as ``components``, an array of doubles."""
        projected_df = self.model.transform(df)
        return projected_df.withColumn(
            "components", vector_to_array(FEATURES_COL)
        ).drop(*[stage.getOutputCol() for stage in self.model.stages])

    def for_learning(self, df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
        """Return the pipeline that builds ``FEATURES_COL`` for training a model on ``df``.

        ``df`` must be the data the PCA was fitted on. Components beyond its numerical rank vary
        only by rounding error and are masked to 0. Linear models rescale their inputs and would
        otherwise fit huge weights to that noise. Low variance alone never masks a component.
        """
        variance_ratios = self.explained_shares
        if variance_ratios[-1] > SIGNIFICANT_VARIANCE_RATIO:
            return self.model
        within_rank = np.arange(len(variance_ratios)) < compute_numerical_rank(
            df, feature_cols
        )
        if within_rank.all():
            return self.model
        *preprocessing_stages, pca = self.model.stages
        mask = ElementwiseProduct(
            scalingVec=within_rank.astype(float),
            inputCol="unmasked",
            outputCol=FEATURES_COL,
        )
        return PipelineModel(
            [*preprocessing_stages, pca.copy().setOutputCol("unmasked"), mask]
        )


def component_names(count: int) -> list[str]:
    return [f"PC{number}" for number in range(1, count + 1)]


def fit_pca(
    df: DataFrame,
    feature_cols: Sequence[str],
    count: int = COMPONENT_COUNT,
    scaled: bool = False,
) -> PrincipalComponents:
    """Fit PCA on ``df``, which must have no missing features and is scanned several times.

    Covariance is undefined for fewer than two rows. In that case the result uses the coordinate
    axes and ``is_fitted`` is false.
    """
    is_fitted = len(df.select().take(2)) == 2
    if not is_fitted:
        df = df.sparkSession.range(2).selectExpr(
            *[f"0D AS {name}" for name in feature_cols]
        )
    pca = PCA(
        k=min(count, len(feature_cols)),
        inputCol=SCALED_COL if scaled else ASSEMBLED_COL,
        outputCol=FEATURES_COL,
    )
    model = Pipeline(stages=[_build_scaler(), pca] if scaled else [pca]).fit(
        _assemble_vectors(df, feature_cols)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=ASSEMBLED_COL)
    return PrincipalComponents(PipelineModel([assembler, *model.stages]), is_fitted)


def compute_numerical_rank(df: DataFrame, feature_cols: Sequence[str]) -> int:
    """Return the rank of the centred feature matrix, independent of feature and row scale.

    Features are centred on their median and divided by their interdecile range (or full range if
    that is 0), then outlier rows are scaled down. Both steps preserve the rank and keep rounding
    error from obscuring it.
    """
    quantile_exprs = [
        f"percentile_approx(double({name}), array(0, .1, .5, .9, 1))"
        for name in feature_cols
    ]
    [quantiles] = df.selectExpr(*quantile_exprs).collect()
    if quantiles[0] is None:
        return 0
    scaled_exprs = [
        f"({name} - {median!r}D) / {p90 - p10 or maximum - minimum!r}D"
        for name, (minimum, p10, median, p90, maximum) in zip(
            feature_cols, quantiles, strict=True
        )
        if minimum < maximum
    ]
    # Add a constant coordinate and mirror every row so the rank does not depend on the origin.
    max_abs_expr = "array_max(transform(point, x -> abs(x))) AS reach"
    points_df = (
        df.selectExpr(f"array({', '.join(['1D', *scaled_exprs])}) AS point")
        .selectExpr("point", max_abs_expr, "explode(array(1, -1)) AS side")
        .select(
            array_to_vector(expr("transform(point, x -> side * x / reach)")).alias(
                ASSEMBLED_COL
            )
        )
    )
    [[correlations]] = Correlation.corr(points_df, ASSEMBLED_COL).collect()
    eigenvalues = np.linalg.eigvalsh(np.nan_to_num(correlations.toArray()))
    return int((eigenvalues > RANK_TOLERANCE).sum()) - 1


def standardise(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``scaled``: z-scores using the sample standard deviation. Constant features become 0."""
    if df.isEmpty():
        return df.withColumn(SCALED_COL, double_array(feature_cols))
    assembled_df = _assemble_vectors(df, feature_cols)
    scaled_df = _build_scaler().fit(assembled_df).transform(assembled_df)
    return scaled_df.withColumn(SCALED_COL, vector_to_array(SCALED_COL)).drop(
        ASSEMBLED_COL
    )


def _assemble_vectors(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble vectors twice as fast as ``VectorAssembler``, but not as a persistable stage."""
    return df.withColumn(ASSEMBLED_COL, array_to_vector(double_array(feature_cols)))


def _build_scaler() -> StandardScaler:
    return StandardScaler(inputCol=ASSEMBLED_COL, outputCol=SCALED_COL, withMean=True)
