"""Validate model and search results against brute-force references or held-out data."""

from collections import defaultdict
from datetime import timedelta
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from pitchside.analytics.chemistry import compute_chemistry_terms
from pitchside.analytics.counters import STYLE_METRICS
from pitchside.analytics.register import FORMATION, ROLES
from pitchside.files import materialize
from pitchside.functions.events import SHOT
from pitchside.models import forecasts, partnerships, signings, styles
from pitchside.models.affinity import AffinityModel, block_count, assign_als_ids
from pitchside.plans import models, network
from pitchside.season import Season
from pitchside.session import HEAVY_KEY_ROWS
from pitchside.sources.schemas import TABLE_SCHEMAS
from tests.comparing import (
    assert_same_rows,
    run_reference_sql_as_pandas,
    collect_as_pandas,
    frame,
)
from tests.seasons import (
    KICKOFF,
    make_event,
    make_header,
    add_row_numbers,
    make_team,
    write_season,
)

pytestmark = pytest.mark.side_by_side

on_both_seasons = pytest.mark.parametrize("which", ["sample", "odd"])


def _get_style_vectors(season: str, least_actions: int) -> pd.DataFrame:
    metrics = (
        run_reference_sql_as_pandas(season, "player_season_metrics")
        .set_index("player_id")
        .sort_index()
    )
    return metrics.loc[metrics["n_actions"] >= least_actions, list(STYLE_METRICS)]


def _join_player_profiles(pdf: pd.DataFrame, season: str) -> pd.DataFrame:
    return pdf.merge(
        run_reference_sql_as_pandas(season, "players_filled")[
            ["player_id", "player_role", "birth_date"]
        ]
    )


def _compute_pairwise_distances(
    points: np.ndarray, other_points: np.ndarray
) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def _rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def _compute_best_k_means_cost(points: np.ndarray, n_restarts: int = 200) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_restarts):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(20):
            labels = _compute_pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(
            (_compute_pairwise_distances(points, centroids).min(axis=1) ** 2).sum()
        )
    return min(costs)


@on_both_seasons
def test_communities_are_connected_and_match_or_exceed_team_modularity(seasons, which):
    spark, season = seasons[which]
    edges = run_reference_sql_as_pandas(season, "chemistry_both_ways").query(
        "n_together >= 1 and chemistry > 0.500000001"
    )
    weights = (edges["chemistry"] - 0.5) / (edges["chemistry"] - 0.5).sum()

    def is_internal_edge(labels: pd.Series) -> pd.Series:
        return edges["player_id"].map(labels) == edges["partner_id"].map(labels)

    def compute_modularity(labels: pd.Series) -> float:
        return (
            weights[is_internal_edge(labels)].sum()
            - (weights.groupby(edges["player_id"].map(labels)).sum() ** 2).sum()
        )

    actual = collect_as_pandas(network.chemistry_communities(spark, season)).set_index(
        "player_id"
    )
    assert actual["n_links"].to_dict() == edges.groupby("player_id").size().to_dict()
    team_by_player = run_reference_sql_as_pandas(season, "rating_current").set_index(
        "player_id"
    )["team_id"]
    assert (
        compute_modularity(actual["community_id"])
        >= compute_modularity(team_by_player) - 1e-9
    )

    internal_edges = edges[is_internal_edge(actual["community_id"])]
    for community_id, members in actual.groupby("community_id"):
        visited = {community_id}
        while (
            frontier := set(
                internal_edges.loc[
                    internal_edges["player_id"].isin(visited), "partner_id"
                ]
            )
            - visited
        ):
            visited |= frontier
        assert (visited, min(visited)) == (set(members.index), community_id)
        assert set(members["community_size"]) == {len(members)}


@on_both_seasons
def test_best_eleven_is_locally_optimal(seasons, which):
    spark, season = seasons[which]
    squads = _join_player_profiles(
        run_reference_sql_as_pandas(season, "rating_current"), season
    ).dropna(subset="team_id")
    ratings = dict(zip(squads["player_id"], squads["rating"], strict=True))
    chemistry = defaultdict(
        lambda: 0.5,
        run_reference_sql_as_pandas(season, "chemistry_current").set_index(
            ["p1", "p2"]
        )["chemistry"],
    )

    def compute_strength(ids) -> float:
        return np.mean([ratings[player] for player in ids]) + np.mean(
            [chemistry[pair] for pair in combinations(sorted(ids), 2)]
        )

    actual = collect_as_pandas(models.best_eleven(spark, season))
    assert len(actual)
    for team_id, squad in squads.sort_values(
        ["rating", "player_id"], ascending=[False, True]
    ).groupby("team_id"):
        by_role = {
            role: list(squad.loc[squad["player_role"] == role, "player_id"])
            for role in ROLES
        }
        top_rated = [
            player
            for role, n_slots in FORMATION.items()
            for player in by_role[role][:n_slots]
        ]
        lineup = actual[actual["team_id"] == team_id].sort_values("slot_no")
        if len(top_rated) < 11:
            assert lineup.empty
            continue
        selected = set(lineup["player_id"])
        assert list(lineup["player_role"]) == [
            role for role, n_slots in FORMATION.items() for _ in range(n_slots)
        ]
        assert list(lineup["player_id"]) == [
            player for role in ROLES for player in sorted(selected & set(by_role[role]))
        ]
        assert list(lineup["strength"]) == approx([compute_strength(selected)] * 11)
        swapped_lineups = [
            selected ^ {player_out, player_in}
            for candidates in map(set, by_role.values())
            for player_out in candidates & selected
            for player_in in candidates - selected
        ]
        assert (
            compute_strength(selected)
            >= max(map(compute_strength, [top_rated, *swapped_lineups])) - 1e-9
        )


@on_both_seasons
def test_signings_come_from_other_teams_ranked_by_expected_gain(seasons, which):
    spark, season = seasons[which]
    team_by_player = (
        run_reference_sql_as_pandas(season, "rating_current")
        .dropna(subset="team_id")
        .set_index("player_id")["team_id"]
    )
    actual = collect_as_pandas(models.recommend_signings(spark, season)).sort_values(
        "place"
    )
    assert actual["team_id"].nunique() >= 4
    assert (actual["current_team_id"] == actual["player_id"].map(team_by_player)).all()
    assert (actual["current_team_id"] != actual["team_id"]).all()
    for _, recommendations in actual.groupby("team_id"):
        assert list(recommendations["place"]) == list(
            range(1, recommendations["player_id"].nunique() + 1)
        )
        assert recommendations["expected_gain"].round(9).is_monotonic_decreasing


def test_top_signing_needs_no_shared_matches_with_squad(spark, new_folder):
    # Players are in form on alternate weeks: odd IDs in odd weeks, even IDs in even weeks. Team 0 has only odd IDs.
    # Team 1's star player has the same form pattern and the largest variance, but the two teams never play each other.
    squads = [
        list(range(1, 12, 2)),
        *[list(range(100 * team_id, 100 * team_id + 6)) for team_id in range(1, 8)],
    ]
    star_id = 101
    rng = np.random.default_rng(0)
    headers = []
    events = []
    for week in range(40):
        while {0, 1} in map(set, fixtures := rng.permutation(8).reshape(4, 2).tolist()):
            continue
        for team_ids in fixtures:
            teams = {team_id: make_team(squads[team_id]) for team_id in team_ids}
            headers.append(
                make_header(len(headers), teams, KICKOFF + timedelta(weeks=week))
            )
            in_form = [
                player
                for team_id in team_ids
                for player in squads[team_id]
                if player % 2 == week % 2
            ]
            shooters = in_form * 2 + [star_id] * 6 * (star_id in in_form)
            events += [
                make_event(player, SHOT, 1801, match_id=len(headers) - 1)
                for player in shooters
            ]
    season = write_season(
        new_folder(),
        match_headers=add_row_numbers(headers, "header_no"),
        match_events=add_row_numbers(events, "event_id", "seq"),
        players=add_row_numbers(
            [{"player_id": player} for squad in squads for player in squad], "row_no"
        ),
    )
    recommendations = (
        models.recommend_signings(spark, season)
        .where("team_id = 0")
        .orderBy("place")
        .collect()
    )
    assert (recommendations[0].player_id, recommendations[0].members_met) == (
        star_id,
        0,
    )
    assert (
        all(row.player_id % 2 for row in recommendations)
        and recommendations[0].factor_trust > 0.8
    )


def test_chemistry_forecast_beats_mean_baseline_without_holdout_leakage(
    spark, sample_season
):
    gains = run_reference_sql_as_pandas(sample_season, "past_gains").sort_values(
        ["p1", "p2"]
    )
    is_holdout = (gains["p2"] - gains["p1"]) % 5 == 0
    actual = collect_as_pandas(
        models.chemistry_forecast(spark, sample_season)
    ).sort_values(["p1", "p2"])
    assert actual[gains.columns].to_numpy() == approx(gains[is_holdout].to_numpy())
    baseline_rmse = _rmse(actual["gain"] - gains.loc[~is_holdout, "gain"].mean())
    assert _rmse(actual["gain"] - actual["predicted_gain"]) <= 0.8 * baseline_rmse

    season = Season(spark, sample_season)
    corrupted_chemistry = F.expr("IF((player_a - player_b) % 5 = 0, 9, chemistry)")
    corrupted_df = season.table("past_chemistry").withColumn(
        "chemistry", corrupted_chemistry
    )
    comparison = actual.merge(
        collect_as_pandas(partnerships.backtest_gains(corrupted_df, season.players)),
        on=["p1", "p2"],
    )
    assert list(comparison["predicted_gain_y"]) == approx(
        list(actual["predicted_gain"]), abs=1e-6
    )


def test_backtest_uses_first_valid_record_per_season_and_predicts_zero_without_training_data(
    spark,
):
    invalid_rows = [
        (1, 6, 0, 0.9),
        (1, 6, None, 0.9),
        (1, 6, 2, float("nan")),
        (1, 1, 2, 0.9),
        (1, 11, 2, 0.9),
    ]
    season_rows = [
        *[(2020, *row) for row in invalid_rows],
        (2020, 6, 1, 3, 0.8),
        (2020, 1, 6, 9, 0.1),
        (2021, 1, 6, 1, 0.4),
    ]
    chemistry_df = frame(
        spark,
        [(row_no, *row) for row_no, row in enumerate(season_rows)],
        TABLE_SCHEMAS["past_chemistry"],
    )
    players_df = frame(spark, [(1,), (6,), (6,)], "player_id bigint")
    assert partnerships.backtest_gains(chemistry_df, players_df).collect() == [
        (1, 6, 4, approx(0.05), 0.0)
    ]


def _compute_holdout_error(affinities_df) -> float:
    """Return the model's RMSE on a 10% holdout of pairs, relative to predicting the holdout mean."""
    is_holdout = F.expr("pmod(xxhash64(p1, p2), 10) = 0")
    predictions = collect_as_pandas(
        AffinityModel.fit(affinities_df.where(~is_holdout)).predict(
            affinities_df.where(is_holdout)
        )
    )
    return (
        _rmse(predictions["expected"] - predictions["affinity"])
        / predictions["affinity"].std()
    )


@cache
def _compute_season_affinity_error(spark, season: str) -> float:
    return _compute_holdout_error(
        materialize(
            signings.pair_affinities(
                compute_chemistry_terms(Season(spark, season).history)
            )
        )
    )


def test_affinity_model_recovers_synthetic_affinities_with_hub_node(spark):
    session = spark.newSession()
    session.conf.set(HEAVY_KEY_ROWS, "100")
    rng = np.random.default_rng(0)
    factors = rng.normal(scale=0.2, size=(150, 2))
    observed_pairs = [
        pair for pair in combinations(range(150), 2) if 7 in pair or rng.random() < 0.4
    ]
    rows = [
        (2**40 + a, 2**40 + b, factors[a] @ factors[b] + rng.normal(scale=0.005))
        for a, b in observed_pairs
    ]
    assert (
        _compute_holdout_error(
            frame(session, rows, "p1 bigint, p2 bigint, affinity double")
        )
        < 0.5
    )


def test_affinity_model_beats_mean_baseline_on_holdout(spark, large_season):
    assert _compute_season_affinity_error(spark, large_season) < 1


@pytest.mark.xfail(
    strict=True,
    reason="The error is 0.95: in the sample season, affinity does not outlast a match.",
)
def test_affinity_model_beats_mean_baseline_on_holdout_by_ten_percent(
    spark, large_season
):
    assert _compute_season_affinity_error(spark, large_season) < 0.9


@on_both_seasons
def test_style_clusters_are_compact_and_deterministic(seasons, which):
    spark, season = seasons[which]
    vectors = _get_style_vectors(season, least_actions=10)
    clusters_df = models.player_style_clusters(spark, season)
    actual = collect_as_pandas(clusters_df).set_index("player_id").sort_index()
    assert list(actual.index) == list(vectors.index)
    assert set(actual["cluster_id"]) == set(range(5))
    centroid_distances = _compute_pairwise_distances(
        vectors.to_numpy(), vectors.groupby(actual["cluster_id"]).mean().to_numpy()
    )
    assert list(actual["distance"]) == approx(
        centroid_distances[np.arange(len(actual)), actual["cluster_id"]]
    )
    assert (actual["distance"] <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.9
    assert (actual["distance"] ** 2).sum() <= 1.25 * _compute_best_k_means_cost(
        vectors.to_numpy()
    )

    cold_start = (
        collect_as_pandas(models.cold_start_ratings(spark, season))
        .set_index("player_id")
        .sort_index()
    )
    assert cold_start["cluster_id"].equals(actual["cluster_id"])
    ratings = (
        run_reference_sql_as_pandas(season, "rating_current")
        .set_index("player_id")
        .loc[cold_start.index]
    )
    established = ratings["rating"].where(ratings["n_matches"] >= 5)
    expected = established.fillna(
        established.groupby(cold_start["cluster_id"]).transform("mean")
    ).fillna(established.mean())
    assert list(cold_start["established"]) == list(established.notna())
    assert list(cold_start["estimated_rating"]) == approx(list(expected))


@pytest.mark.parametrize("which", ["large", "odd"])
def test_similar_players_has_high_nearest_neighbour_recall(seasons, which):
    spark, season = seasons[which]
    vectors = _get_style_vectors(season, least_actions=50)
    distances = _compute_pairwise_distances(vectors.to_numpy(), vectors.to_numpy())
    k = min(5, len(vectors) - 1)
    actual = collect_as_pandas(models.similar_players(spark, season)).sort_values(
        ["player_id", "place"]
    )
    assert list(actual["place"]) == list(range(1, k + 1)) * len(vectors)
    player_idx, similar_idx = (
        vectors.index.get_indexer(actual[column])
        for column in ("player_id", "similar_id")
    )
    assert list(actual["distance"]) == approx(distances[player_idx, similar_idx])
    assert (
        actual["distance"] <= np.sort(distances)[player_idx, k] + 1e-9
    ).sum() >= 0.9 * len(actual)


@on_both_seasons
def test_age_curves_match_quadratic_least_squares_fit(seasons, which):
    spark, season = seasons[which]
    ratings = _join_player_profiles(
        run_reference_sql_as_pandas(season, "rating_history"), season
    )
    ratings["x"] = (
        ratings["kickoff"].dt.floor("D") - ratings["birth_date"].dt.floor("D")
    ).dt.days / 365.25 - 27
    actual = collect_as_pandas(models.rating_age_curve(spark, season)).set_index(
        "player_role"
    )
    assert set(actual.index) == set(ROLES)
    for role, curve in actual.iterrows():
        samples = ratings[
            (ratings["player_role"] == role) & ratings["x"].between(15 - 27, 45 - 27)
        ]
        fit = np.polynomial.Polynomial.fit(samples["x"], samples["rating"], 2).convert()
        assert list(curve) == approx(
            [len(samples), *fit.coef, _rmse(fit(samples["x"]) - samples["rating"])]
        )


def test_role_classifier_is_accurate_on_holdout(spark, large_season):
    actual = collect_as_pandas(models.role_classifier(spark, large_season))
    assert sorted(actual["player_id"]) == list(
        _get_style_vectors(large_season, least_actions=50).index
    )
    assert set(actual["predicted_role"]) == set(ROLES)
    labelled_holdout = actual[actual["held_out"] & actual["known_role"].notna()]
    assert len(labelled_holdout) >= 100
    assert (
        labelled_holdout["predicted_role"] == labelled_holdout["known_role"]
    ).mean() >= 0.8


def test_role_classifier_excludes_holdout_labels_from_training(spark, sample_season):
    season = Season(spark, sample_season)
    metrics_df = materialize(season.player_metrics)

    def predict_roles(role_expr: str) -> dict:
        classified_df = styles.classify_roles(
            metrics_df, season.players.withColumn("player_role", F.expr(role_expr))
        )
        return dict(classified_df.select("player_id", "predicted_role").collect())

    assert predict_roles("IF(player_id % 5 = 0, 'GK', player_role)") == predict_roles(
        "player_role"
    )
    assert set(predict_roles("IF(player_id % 5 = 0, 'GK', NULL)").values()) == {"MD"}


def test_performance_forecast_beats_mean_baseline(spark, large_season):
    starters = run_reference_sql_as_pandas(large_season, "match_participants").query(
        "started"
    )
    samples = (
        run_reference_sql_as_pandas(large_season, "match_performance")
        .merge(starters)
        .sort_values(["match_id", "player_id"])
    )
    is_training = samples["kickoff"] < forecasts.CUT_OFF
    actual = collect_as_pandas(
        models.performance_forecast(spark, large_season)
    ).sort_values(["match_id", "player_id"])
    assert list(actual["player_perf"]) == approx(
        list(samples.loc[~is_training, "player_perf"])
    )
    baseline_rmse = _rmse(
        actual["player_perf"] - samples.loc[is_training, "player_perf"].mean()
    )
    assert (
        _rmse(actual["player_perf"] - actual["predicted_perf"]) <= 0.98 * baseline_rmse
    )


def test_outcome_forecast_beats_class_frequency_baseline(spark, large_season):
    actual = collect_as_pandas(models.match_outcome_model(spark, large_season))
    probabilities = actual[
        [f"p_{outcome}" for outcome in forecasts.OUTCOMES]
    ].to_numpy()
    assert len(actual) >= 200
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    true_class_probabilities = probabilities[
        np.arange(len(actual)), actual["outcome"].map(forecasts.OUTCOMES.index)
    ]
    class_frequencies = actual["outcome"].map(
        actual["outcome"].value_counts(normalize=True)
    )
    assert (
        -np.log(true_class_probabilities).mean()
        <= -0.99 * np.log(class_frequencies).mean()
    )


@pytest.mark.parametrize("model", ["performances", "outcomes"])
def test_forecast_has_no_leakage_from_current_or_future_matches(
    spark, odd_season, model
):
    def run_forecast(season: Season):
        if model == "performances":
            forecast_df = forecasts.forecast_performances(season.history).drop(
                "player_perf"
            )
        else:
            forecast_df = forecasts.forecast_outcomes(season.history, season.matches)
        return forecast_df.where(F.col("match_id") == match_id).toArrow()

    full_season = Season(spark, odd_season)
    truncated_season = Season(spark, odd_season)
    forecast_matches_df = full_season.matches.join(
        forecasts.forecast_outcomes(full_season.history, full_season.matches),
        "match_id",
    )
    match_id, kickoff = (
        forecast_matches_df.orderBy("kickoff", "match_id")
        .select("match_id", "kickoff")
        .first()
    )
    prior_matches_df = full_season.matches.where(
        F.struct("kickoff", "match_id")
        < F.struct(F.lit(kickoff), F.expr(f"{match_id}L"))
    )
    truncated_season.events = full_season.events.join(
        prior_matches_df, "match_id", "left_semi"
    )
    expected = run_forecast(full_season)
    assert expected.num_rows
    assert_same_rows(run_forecast(truncated_season), expected)


def test_forecasts_return_neutral_defaults_without_training_data(spark, odd_season):
    season = Season(spark, odd_season)
    early_cutoff = forecasts.CUT_OFF - timedelta(days=999)
    assert set(
        collect_as_pandas(
            forecasts.forecast_performances(season.history, early_cutoff)
        )["predicted_perf"]
    ) == {0.5}
    assert set(
        collect_as_pandas(
            forecasts.forecast_outcomes(season.history, season.matches, early_cutoff)
        )["p_draw"]
    ) == {1 / 3}


def test_als_ids_colocate_each_league_and_split_hub_across_blocks(strained_spark):
    rows = [
        pair
        for league in range(12)
        for pair in combinations(range(10 * league, 10 * league + 10), 2)
    ]
    pairs_df = frame(strained_spark, [*rows, (500, 501)], "p1 bigint, p2 bigint")
    nodes_df = frame(
        strained_spark,
        [*[(node, 9) for node in range(120)], (500, 60), (501, 1)],
        "node bigint, pairs bigint",
    )
    actual = assign_als_ids(pairs_df, nodes_df, 12).collect()
    ids_by_node = {
        row.node: range(row["first"], row["first"] + row.pieces) for row in actual
    }
    assert sorted(
        als_id for id_range in ids_by_node.values() for als_id in id_range
    ) == list(range(125))
    assert all(ids_by_node[p1][0] % 12 == ids_by_node[p2][0] % 12 for p1, p2 in rows)
    assert len({als_id % 12 for als_id in ids_by_node[500]}) == 4


def test_block_count_grows_only_when_blocks_reach_capacity():
    assert block_count(25_000_000) == block_count(2_500_000)
    assert all(
        n_pairs / block_count(n_pairs) <= 6_000_000 for n_pairs in (1, 10**8, 10**10)
    )
