"""Tests for model quality on held-out data and for target leakage from the test set."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from reelhouse.functions.cells_sql import missing, with_parsed_records
from reelhouse.models import box_office, genre_guess
from reelhouse.models.registry import load_model
from reelhouse.models.segments import movie_segments
from reelhouse.models.suspicion import suspicious_updates
from reelhouse.plans.feed import reverted_edits
from reelhouse.plans.feed_sql import UPDATES
from reelhouse.plans.identity import get_first_records
from reelhouse.plans.identity_sql import FIRST_RECORDS
from reelhouse.sinks.published import read_published
from reelhouse.sources.tables import read_catalogue, read_table
from tests.helpers import collect_sorted_rows, run_sql
from tests.made_up_tables import (
    generate_dirty_tables,
    record,
    format_record_list,
    make_stored_movie,
    update,
    write_tables,
)

JOBS = [
    box_office.predict_missing_revenue,
    box_office.predict_loss,
    genre_guess.predict_missing_genres,
    movie_segments,
    suspicious_updates,
]


def join_stored_movies(result_df, data_dir: str) -> pd.DataFrame:
    return result_df.toPandas().merge(
        pq.read_table(f"{data_dir}/stored_movies.parquet").to_pandas(), on="id_movies"
    )


def read_reported_metrics(spark, metrics_dir, *metric_names: str) -> tuple:
    (row,) = collect_sorted_rows(read_published(spark, str(metrics_dir)), *metric_names)
    return row


def test_revenue_model_beats_budget_only_baseline(spark, sample_data, tmp_path):
    predictions_df = box_office.predict_missing_revenue(
        spark, sample_data, str(tmp_path)
    )
    movies = join_stored_movies(predictions_df, sample_data)
    assert [(len(movies),)] == run_sql(
        sample_data, "SELECT count(*) FROM stored_movies WHERE budget > 0"
    )[1]
    assert ((movies.data_role == "unknown") == (movies.revenue <= 0)).all()
    train, test = (movies[movies.data_role == role] for role in ("train", "test"))
    baseline_predictions = np.polyval(
        np.polyfit(np.log(train.budget), np.log(train.revenue), 1), np.log(test.budget)
    )
    log_predictions = (np.log(test.predicted_revenue), baseline_predictions)
    rmse, baseline_rmse = (
        np.sqrt(np.mean((predicted - np.log(test.revenue)) ** 2))
        for predicted in log_predictions
    )
    assert rmse < 0.9 * baseline_rmse
    assert read_reported_metrics(
        spark, tmp_path / "revenue", "log_rmse", "baseline_log_rmse"
    ) == pytest.approx((rmse, baseline_rmse))

    stored_df, genres_df = read_catalogue(spark, sample_data)
    model = load_model(spark, LinearRegressionModel, str(tmp_path / "revenue"))
    rescored_df = box_office.predict_revenue(
        model, box_office.build_movie_features(stored_df.where("budget > 0"), genres_df)
    )
    assert collect_sorted_rows(
        rescored_df, "id_movies", "predicted_revenue"
    ) == collect_sorted_rows(predictions_df, "id_movies", "predicted_revenue")


def test_loss_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, sample_data, tmp_path
):
    movies = join_stored_movies(
        box_office.predict_loss(spark, sample_data, str(tmp_path)), sample_data
    )
    assert (movies.is_loss == (movies.revenue < movies.budget)).all()
    test = movies[movies.id_movies % 5 == 0]
    margins = np.subtract.outer(
        *(
            test.loss_probability[mask].to_numpy()
            for mask in (test.is_loss, ~test.is_loss)
        )
    )
    auc = np.mean((np.sign(margins) + 1) / 2)
    assert auc > 0.73
    assert test.loss_probability.mean() == pytest.approx(test.is_loss.mean(), abs=0.06)
    assert read_reported_metrics(
        spark, tmp_path / "loss", "area_under_roc"
    ) == pytest.approx((auc,), abs=1e-3)
    assert (
        load_model(spark, LogisticRegressionModel, str(tmp_path / "loss")).numClasses
        == 2
    )


@pytest.mark.parametrize(
    ("job", "low", "high"),
    [(JOBS[0], 1e-308, 1e308), (JOBS[1], 0, 1)],
    ids=["revenue", "loss"],
)
def test_dirty_data_predictions_are_in_range_and_ignore_held_out_revenue(
    spark, odd_data, tmp_path, job, low, high
):
    tables = generate_dirty_tables()
    for movie in tables["stored_movies"]:
        movie.update(
            lucro="$1.00",
            revenue=movie["revenue"] * (1000 if movie["id_movies"] % 5 == 0 else 1),
        )
    data_dirs = (odd_data, write_tables(tmp_path, **tables))
    original, perturbed = (
        [row[-1] for row in collect_sorted_rows(job(spark, data_dir))]
        for data_dir in data_dirs
    )
    assert all(low <= value <= high for value in original)
    assert perturbed == pytest.approx(original, rel=1e-9)


def test_genre_model_beats_most_frequent_genre_baseline(spark, sample_data, tmp_path):
    sql = f"SELECT id_movies, [r.id FOR r IN records] FROM {with_parsed_records(FIRST_RECORDS, 'genres')}"
    labels = dict(run_sql(sample_data, f"{sql} WHERE NOT {missing('overview')}")[1])
    rows = collect_sorted_rows(
        genre_guess.predict_missing_genres(spark, sample_data, str(tmp_path))
    )
    roles = {
        movie_id: ("train" if movie_id % 5 else "test") if genres else "unknown"
        for movie_id, genres in labels.items()
    }
    assert {movie_id: role for movie_id, role, _ in rows} == roles
    frequencies = Counter(
        genre
        for movie_id in labels
        if roles[movie_id] == "train"
        for genre in set(labels[movie_id])
    )
    ((top_genre, _),) = frequencies.most_common(1)
    hits = [
        (predicted in labels[movie_id], top_genre in labels[movie_id])
        for movie_id, role, predicted in rows
        if role == "test"
    ]
    hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert hit_rate > baseline_hit_rate + 0.2
    reported_metrics = read_reported_metrics(
        spark, tmp_path / "genre_quality", "hit_rate", "baseline_hit_rate"
    )
    assert reported_metrics == pytest.approx((hit_rate, baseline_hit_rate))


def test_genre_predictions_use_only_training_data_and_match_saved_model(
    spark, tmp_path
):
    raw_records = [
        record(
            1, 1, overview="Rockets, orbit and ROBOTS.", genres=format_record_list(7)
        ),
        record(2, 2, overview="Kisses and letters.", genres=format_record_list(-8, -8)),
        record(3, 5, overview="robots in orbit", genres=format_record_list(99)),
        record(4, 6, overview="Letters!", genres="junk"),
        record(5, 7, overview="NA"),
        record(6, 8, overview="Zeppelin", genres="[]"),
        record(7, 9, overview="Zeppelin", genres=format_record_list(7)),
        record(8, 11, overview="Kisses", genres=format_record_list(-8)),
    ]
    # Only recurring tokens become features, so "zeppelin" is excluded.
    raw_records += [
        {**raw_records[n % 2], "src_pos": 100 + n, "id": str(101 + 5 * n)}
        for n in range(16)
    ]
    data_dir = write_tables(tmp_path, movies_raw=raw_records)
    predictions = collect_sorted_rows(
        genre_guess.predict_missing_genres(spark, data_dir, str(tmp_path / "models"))
    )
    assert predictions[:5] == [
        (1, "train", 7),
        (2, "train", -8),
        (5, "test", 7),
        (6, "unknown", -8),
        (8, "unknown", -8),
    ]
    token_weights_df = genre_guess.get_token_weights_table(
        spark, str(tmp_path / "models")
    ).read()
    overviews_df = get_first_records(
        read_table(spark, data_dir, "movies_raw"), "overview"
    ).where("id_movies = 6")
    assert collect_sorted_rows(
        genre_guess.predict_genres(token_weights_df, overviews_df), "predicted_genre"
    ) == [(-8,)]


@pytest.mark.parametrize("tables", ["sample_data", "odd_data"])
def test_segments_are_compact_and_report_distance_to_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    movies = join_stored_movies(movie_segments(spark, data_dir), data_dir)
    points = np.column_stack(
        [np.log(movies[["budget", "revenue", "vote_count"]]), movies.vote_average]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[movies.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert movies.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), movies.segment]
    )
    assert (movies.distance**2).sum() < 0.38 * (points**2).sum()
    assert np.mean(distances.argmin(axis=1) == movies.segment) > 0.97


def test_movies_with_identical_features_share_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_movies=[
            make_stored_movie(movie_id, vote_average=0.1) for movie_id in range(7)
        ],
    )
    assert set(
        collect_sorted_rows(movie_segments(spark, data_dir), "segment", "distance")
    ) == {(0, 0.0)}


def test_injected_anomalies_rank_first_and_corrections_are_not_flagged(spark, tmp_path):
    # These malicious edits are synthetic.
    anomalies = {
        105: ({"vote_average": "0.5"}, "vote_average: plunges"),
        305: ({"vote_count": "9000000"}, "vote_count: jumps"),
        505: ({"title": "Buy cheap watches"}, "title: replaced"),
        700: ({"revenue": "9"}, "revenue: plunges"),
        909: ({"budget": "lots"}, "budget: unusable"),
    }
    updates = [
        update(100 * movie_id + n, movie_id, n, vote_count=str(10 + n))
        for movie_id in range(20)
        for n in range(10)
    ]
    for row in updates:
        row.update(anomalies.get(row["update_id"], [{}])[0])
    stored_movies = [
        make_stored_movie(movie_id, title=f"Movie {movie_id}", vote_average=6.4)
        for movie_id in range(10)
    ]
    ranked_df = suspicious_updates(
        spark,
        write_tables(tmp_path, movie_updates=updates * 2, stored_movies=stored_movies),
    )
    rows = collect_sorted_rows(ranked_df, "place", "update_id", "reason", "score")
    assert [row[:3] for row in rows[:5]] == [
        (1, update_id, reason) for update_id, (_, reason) in anomalies.items()
    ]
    assert len(rows) == 200 and {
        (rank, reason, score) for rank, _, reason, score in rows[5:]
    } == {(6, None, 0.0)}


def test_reverted_edits_are_overrepresented_in_top_ranks(spark, sample_data):
    reverted_ids = {
        update_id
        for (update_id,) in collect_sorted_rows(
            reverted_edits(spark, sample_data), "update_id"
        )
    }
    ranking = collect_sorted_rows(
        suspicious_updates(spark, sample_data), "place", "update_id"
    )
    was_reverted = np.array([update_id in reverted_ids for _, update_id in ranking])
    assert was_reverted[: len(ranking) // 20].mean() > 2 * was_reverted.mean()


def test_each_dirty_update_is_ranked_exactly_once(spark, odd_data, as_if_large):
    rows = collect_sorted_rows(
        suspicious_updates(spark, odd_data), "update_id", "score", "place"
    )
    assert [row[:1] for row in rows] == run_sql(
        odd_data, f"SELECT update_id FROM {UPDATES} ORDER BY 1"
    )[1]
    assert all(
        rank == 1 + sum(other[1] > score for other in rows) for _, score, rank in rows
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert collect_sorted_rows(job(spark, empty_data)) == []
