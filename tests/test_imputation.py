import numpy as np
import pandas as pd
import pytest

from tacklewise.operators.neighbours import find_nearest_neighbours
from tacklewise.plans import imputation
from tacklewise.plans.examples import FEATURES, MOVEMENT_FEATURES, PLAY_FEATURES
from tacklewise.plans.examples_sql import ID_COLUMNS, finite_or_null, parse_number
from tacklewise.plans.imputation import GAME_SITUATION_FEATURES
from tacklewise.session import create_report_df
from tacklewise.sources.schemas import FRAME_KEY, PLAY_KEY
from tests import made_up
from tests.expected import (
    assert_same_rows,
    assert_same_up_to_signs,
    load_expected_examples,
    to_sorted_pandas,
    principal_axes,
    read_csv_dir,
    run_sql,
)


def squared_distances(queries: np.ndarray, donors: np.ndarray) -> np.ndarray:
    return np.nansum((queries[:, None] - donors) ** 2, axis=2)


def create_points_df(spark, points: np.ndarray):
    rows = [
        (i, *[None if np.isnan(x) else x for x in row]) for i, row in enumerate(points)
    ]
    df = create_report_df(spark, rows, "donor int, a double, b double, c double")
    return df.selectExpr("donor", "struct(a, b, c) AS point")


@pytest.mark.parametrize("cell_size", [100_000, 500, 150])
@pytest.mark.parametrize("decimals", [0, 6], ids=["tied", "distinct"])
def test_nearest_neighbours_match_brute_force_search(spark, cell_size, decimals):
    rng = np.random.default_rng(decimals)
    donors = rng.normal(0, [8, 3, 1], (1500, 3)).round(decimals)
    donors[:500] = donors[0]
    queries = rng.normal(0, [8, 3, 30], (300, 3)).round(decimals) + 0.0
    queries[rng.random(queries.shape) < 0.2] = np.nan
    neighbours_df = find_nearest_neighbours(
        create_points_df(spark, queries), create_points_df(spark, donors), 5, cell_size
    )
    rows = neighbours_df.collect()
    assert len(rows) == len(pd.DataFrame(queries).drop_duplicates())
    for point, neighbours in rows:
        [distances] = squared_distances(np.array([point], float), donors)
        donor_ids = [neighbour.donor for neighbour in neighbours]
        assert donor_ids == distances.argsort(kind="stable")[:5].tolist()


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_pass_length_is_imputed_from_five_nearest_plays(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    sql = f"SELECT * REPLACE ({parse_number('pass_length')} AS pass_length) FROM plays"
    plays = (
        run_sql(sql, source_dir)
        .to_pandas()
        .set_index(PLAY_KEY)[[*GAME_SITUATION_FEATURES, "pass_length"]]
    )
    donors = plays.dropna()
    rows = imputation.impute_knn(spark, source_dir).collect()
    assert len(rows) == len(plays) and any(row.is_imputed for row in rows)
    for row in rows:
        play = plays.loc[row.game_id, row.play_id]
        if pd.notna(play.pass_length) or play[GAME_SITUATION_FEATURES].isna().any():
            original_length = None if pd.isna(play.pass_length) else play.pass_length
            assert (row.pass_length, row.is_imputed, row.donors) == (
                original_length,
                False,
                [],
            )
            continue
        donor_keys = [
            tuple(map(int, donor_id.split(":"))) for donor_id in set(row.donors)
        ]
        distances = (
            (donors[GAME_SITUATION_FEATURES] - play[GAME_SITUATION_FEATURES]) ** 2
        ).sum(axis=1)
        assert row.is_imputed and sorted(distances[donor_keys]) == sorted(distances)[:5]
        assert row.pass_length == pytest.approx(donors.pass_length[donor_keys].mean())


@pytest.mark.parametrize(
    "lengths, expected", [([], (None, False, 0)), (["2", "7"], (4.5, True, 2))]
)
def test_knn_imputation_handles_fewer_than_k_donors(spark, sources, lengths, expected):
    plays = [
        made_up.make_play(1, i, pass_length=text)
        for i, text in enumerate(["NA", *lengths])
    ]
    [row] = (
        imputation.impute_knn(spark, sources(plays=plays))
        .filter("play_id = 0")
        .collect()
    )
    assert (row.pass_length, row.is_imputed, len(row.donors)) == expected


def brute_force_impute(frames: pd.DataFrame, keys: list[str], features: list[str]):
    distinct = frames.drop_duplicates(keys).set_index(keys)[features].astype(float)
    donors = distinct.dropna()
    stddevs = frames[features].std()
    distances = squared_distances(
        *((df / stddevs).to_numpy() for df in (distinct, donors))
    )
    means = donors.to_numpy()[distances.argsort(axis=1)[:, :5]].mean(axis=1)
    return frames[keys].join(distinct.where(distinct.notna(), means), on=keys)[features]


def test_knn_components_export_matches_brute_force_imputation(spark, sources, tmp_path):
    tables = made_up.generate_season(dirt=0)
    for table, column, step in [
        ("tracking", "dis", 17),
        ("tracking", "o", 23),
        ("plays", "pass_length", 3),
        ("plays", "down", 10),
    ]:
        for row in tables[table][1::step]:
            row[column] = None
    for row in tables["plays"][30:]:
        row["quarter"] = None
    tables["tracking"] += tables["tracking"][:200]
    source_dir = sources(**tables)

    frames = load_expected_examples(source_dir, "candidates")
    feature_cols = [name for name in FEATURES if name not in ("quarter", "assist")]
    play_df = brute_force_impute(
        frames, PLAY_KEY, [c for c in feature_cols if c in PLAY_FEATURES]
    )
    frame_df = brute_force_impute(
        frames, FRAME_KEY, [c for c in feature_cols if c not in play_df]
    )
    imputed_df = play_df.join(frame_df)
    scaled = ((imputed_df - imputed_df.mean()) / imputed_df.std()).to_numpy()

    result = to_sorted_pandas(
        imputation.knn_imputed_components_export(spark, source_dir, str(tmp_path))
    )
    assert list(result.filled_values) == list(frames[feature_cols].isna().sum(axis=1))
    expected = scaled @ principal_axes(scaled)[1]
    assert_same_up_to_signs(np.stack(result.components), expected, within=1e-6)
    assert len(pd.read_parquet(tmp_path / "components")) == len(frames)
    stages = read_csv_dir(tmp_path / "stage_counts").sort_values("stage_no")
    assert list(stages.column_count) == [18, 17, 17, 16] and set(stages.row_count) == {
        len(frames)
    }


@pytest.mark.parametrize("folder", ["odd_dir", "one_example_dir", "empty_dir"])
def test_knn_components_export_preserves_all_frames(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    result = to_sorted_pandas(
        imputation.knn_imputed_components_export(spark, source_dir)
    )
    assert_same_rows(
        result[FRAME_KEY], load_expected_examples(source_dir, "candidates")[FRAME_KEY]
    )
    assert all(np.isfinite(components).all() for components in result.components)


def test_approximate_medians_are_observed_values_within_rank_tolerance(
    spark, sample_dir
):
    select_list = f"{finite_or_null('dis')} AS dis, {parse_number('o')} AS o, {parse_number('dir')} AS dir"
    source_df = run_sql(
        f"SELECT {ID_COLUMNS}, {select_list} FROM tracking ORDER BY {ID_COLUMNS}",
        sample_dir,
    ).to_pandas()
    result = to_sorted_pandas(imputation.impute_median_approx(spark, sample_dir))
    assert list(result.filled_values) == list(
        source_df[MOVEMENT_FEATURES].isna().sum(axis=1)
    )
    for name in MOVEMENT_FEATURES:
        observed = source_df[name].dropna()
        [median] = set(result[name][source_df[name].isna()])
        assert (
            result[name][observed.index] == observed
        ).all() and median in observed.values
        assert (
            max((observed < median).sum(), (observed > median).sum())
            <= 0.501 * len(observed) + 1
        )


def test_imputed_csv_export_matches_returned_features(spark, odd_dir, tmp_path):
    result = to_sorted_pandas(
        imputation.imputed_feature_export(spark, odd_dir, str(tmp_path))
    )
    features_df = pd.DataFrame(
        np.stack(result.features), columns=result.feature_names[0]
    )
    assert_same_rows(
        read_csv_dir(tmp_path / "imputed"), features_df.join(result["class"])
    )
    assert set(read_csv_dir(tmp_path / "stage_counts").row_count) == {len(result)}
