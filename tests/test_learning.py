"""Models outperform their baselines on held-out data without target leakage."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from quadrangle.jobs import JOBS
from quadrangle.plans import learning
from quadrangle.plans.networks import audience_communities
from quadrangle.plans.ratings import rater_adjusted_scores
from quadrangle.plans.surveys import survey_suggestion_topics
from quadrangle.statements import load_sql
from tests.support.compare import assert_rows, collect_sorted_rows, run_sql
from tests.support.messy import generate_messy_tables
from tests.support.rows import event, parents, ticket

SPLIT_TIME = datetime(2025, 3, 1)
SETTLED_TIME = datetime(2025, 9, 1)


@pytest.fixture(scope="module")
def sample(request, data_root) -> str:
    return str(data_root / (request.config.getoption("tables") or ["sf0.01"])[-1])


@pytest.fixture(params=["sample", "messy"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_quality_metrics(warehouse, model_name: str):
    return warehouse.files(f"{model_name}_quality").read().first()


def test_attendance_model_beats_random_baseline(spark, sample, target, warehouse):
    query = """
        SELECT registration_id, scheduled_start, lower(rtrim(ticket_status, ' ')) AS status
        FROM registration JOIN campus_event USING (event_id) WHERE scheduled_start >= '2025-03-01'
    """
    actuals = run_sql(sample, query).to_pandas()
    predictions_df = learning.predict_attendance(spark, sample, target)
    scored = actuals.merge(predictions_df.toPandas(), how="outer", validate="1:1")
    assert len(scored) == len(actuals) and scored.probability.between(0, 1).all()

    has_valid_status = scored.status.isin(
        ["pending", "confirmed", "cancelled", "attended"]
    )
    eval_set = scored[has_valid_status & (scored.scheduled_start < SETTLED_TIME)]
    attended = eval_set.status == "attended"
    auc = (eval_set.probability.rank()[attended].mean() - (attended.sum() + 1) / 2) / (
        ~attended
    ).sum()
    assert auc >= 0.62
    assert read_quality_metrics(warehouse, "attendance").auc == pytest.approx(
        auc, abs=0.001
    )


def test_demand_forecast_beats_median_baseline(spark, sample, target, warehouse):
    query = """
        SELECT event_id, scheduled_start, ln(1 + count(registration_id)) AS demand
        FROM campus_event LEFT JOIN registration USING (event_id) GROUP BY ALL
    """
    events = run_sql(sample, query).to_pandas()
    held_out = events[events.scheduled_start >= SPLIT_TIME]
    scored = held_out.merge(
        learning.forecast_event_demand(spark, sample, target).toPandas(), how="outer"
    )
    assert (
        len(scored) == len(held_out) and scored.predicted_tickets.between(0, 1e18).all()
    )

    eval_set = scored[scored.scheduled_start < SETTLED_TIME]
    log_error = (np.log1p(eval_set.predicted_tickets) - eval_set.demand).abs().mean()
    training_median = events[events.scheduled_start < SPLIT_TIME].demand.median()
    assert log_error <= 0.9 * (training_median - eval_set.demand).abs().mean()
    assert read_quality_metrics(warehouse, "demand").log_error == pytest.approx(
        log_error
    )


def test_comment_rating_model_beats_mean_baseline(spark, sample, target, warehouse):
    query = "FROM feedback JOIN campus_event USING (event_id) WHERE trim(comment, ' ') <> ''"
    comments = run_sql(sample, query).to_pandas()
    held_out = comments[comments.scheduled_start >= SPLIT_TIME]
    predictions = learning.predict_rating_from_comment(spark, sample, target).toPandas()
    scored = held_out.merge(predictions, how="outer")
    assert len(scored) == len(held_out) and scored.predicted_rating.between(1, 5).all()
    assert (scored.groupby("comment").predicted_rating.nunique() == 1).all()

    eval_set = scored[scored.rating.between(1, 5)]
    rmse = np.sqrt(((eval_set.predicted_rating - eval_set.rating) ** 2).mean())
    training_mean = comments[
        (comments.scheduled_start < SPLIT_TIME) & comments.rating.between(1, 5)
    ].rating.mean()
    assert rmse <= 0.8 * np.sqrt(((training_mean - eval_set.rating) ** 2).mean())
    assert read_quality_metrics(warehouse, "comment_rating").rmse == pytest.approx(rmse)


@pytest.mark.parametrize(
    ("job", "table", "change"),
    [
        (learning.predict_attendance, "registration", {"ticket_status": "Cancelled"}),
        (learning.forecast_event_demand, "registration", {"event_id": None}),
        (learning.predict_rating_from_comment, "feedback", {"rating": 1}),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, stage, messy, target, job, table, change
):
    tables = generate_messy_tables()
    held_out_ids = {
        row["event_id"]
        for row in tables["campus_event"]
        if (row["scheduled_start"] or datetime.min) >= SPLIT_TIME
    }
    modified_folder = stage(
        **tables
        | {
            table: [
                row | change if row["event_id"] in held_out_ids else row
                for row in tables[table]
            ]
        }
    )
    expected = collect_sorted_rows(job(spark, messy).drop("rating"))
    assert expected and all(np.isfinite(row[-1]) for row in expected)
    assert_rows(job(spark, modified_folder, target).drop("rating"), expected)
    assert_rows(job(spark, messy, target, retrain=False).drop("rating"), expected)


def split_interests(folder: str) -> tuple[dict, dict, dict]:
    """Return training events by student, the held-out event by student, and the organizer by event."""
    query = """
        SELECT student_id, list(event_id ORDER BY latest) FROM (
            SELECT student_id, event_id, max(registration_id) AS latest FROM registration
            SEMI JOIN student USING (student_id) SEMI JOIN campus_event USING (event_id) GROUP BY ALL
        ) GROUP BY ALL
    """
    events_by_student = dict(collect_sorted_rows(run_sql(folder, query)))
    held_out = {
        student_id: events[-1]
        for student_id, events in events_by_student.items()
        if len(events) >= 3
    }
    training = {
        student_id: set(events) - {held_out.get(student_id)}
        for student_id, events in events_by_student.items()
    }
    return (
        training,
        held_out,
        dict(
            collect_sorted_rows(
                run_sql(folder, "SELECT event_id, organizer_id FROM campus_event")
            )
        ),
    )


def test_recommendations_beat_popularity_baseline(spark, sample, target, warehouse):
    training, held_out, organizers = split_interests(sample)
    recommendations = defaultdict(set)
    for student_id, _, event_id, _ in collect_sorted_rows(
        learning.recommend_events(spark, sample, target)
    ):
        recommendations[student_id].add(event_id)
    assert {
        key: len(events - training[key]) for key, events in recommendations.items()
    } == dict.fromkeys(training, 10)

    popularity = Counter(
        event_id for events in training.values() for event_id in events
    )
    ranked_events = sorted(
        organizers, key=lambda event_id: (-popularity[event_id], event_id)
    )
    hits = sum(event_id in recommendations[key] for key, event_id in held_out.items())
    baseline_hits = sum(
        event_id
        in [
            other
            for other in ranked_events[: 10 + len(training[key])]
            if other not in training[key]
        ][:10]
        for key, event_id in held_out.items()
    )
    assert hits > baseline_hits
    metrics = read_quality_metrics(warehouse, "recommendation")
    assert metrics[:3] == pytest.approx(
        (len(held_out), hits / len(held_out), baseline_hits / len(held_out))
    )


def test_recommendations_match_brute_force_top_k(spark, messy):
    training, _, organizers = split_interests(messy)
    popularity = Counter(
        event_id for events in training.values() for event_id in events
    )
    organizer_popularity = Counter(
        organizers[event_id] for event_id in popularity.elements()
    )
    expected = []
    for student_id, booked_events in training.items():
        affinity = Counter(organizers[event_id] for event_id in booked_events)
        scores = {
            event_id: affinity[organizer_id]
            * (popularity[event_id] / max(organizer_popularity[organizer_id], 1))
            + 3 * (popularity[event_id] / popularity.total())
            for event_id, organizer_id in organizers.items()
            if event_id not in booked_events
        }
        top_events = sorted(scores, key=lambda event_id: (-scores[event_id], event_id))[
            :10
        ]
        expected += [
            (student_id, rank, event_id, scores[event_id])
            for rank, event_id in enumerate(top_events, 1)
        ]
    assert_rows(learning.recommend_events(spark, messy), expected)


def test_segments_are_compact_and_converged(spark, folder, target, warehouse):
    query = """
        SELECT student_id, category_id, count(*) AS n
        FROM registration JOIN campus_event USING (event_id) SEMI JOIN student USING (student_id)
        WHERE category_id IS NOT NULL GROUP BY ALL
    """
    counts = (
        run_sql(folder, query)
        .to_pandas()
        .pivot(index="student_id", columns="category_id")
        .fillna(0)
    )
    segments = (
        learning.student_segments(spark, folder, target)
        .toPandas()
        .set_index("student_id")
        .sort_index()
    )
    assert (segments.tickets == counts.sum(axis=1)).all() and set(
        segments.segment
    ) == set(range(8))

    category_shares = counts.div(segments.tickets, axis=0)
    centroids = category_shares.groupby(segments.segment).mean().to_numpy()
    distances = ((category_shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(segments)), segments.segment]
    assert (
        assigned_distances.sum()
        <= 0.75 * ((category_shares - category_shares.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    share_totals_df = (
        warehouse.files("student_segment_centres")
        .read()
        .groupBy("segment", "students")
        .sum("share")
    )
    assert_rows(
        share_totals_df,
        [(segment, size, 1.0) for segment, size in Counter(segments.segment).items()],
    )


def test_adjusted_scores_match_fixed_point_of_event_and_rater_bias(spark, folder):
    query = "FROM feedback WHERE rating BETWEEN 1 AND 5 AND event_id IS NOT NULL AND student_id IS NOT NULL"
    feedback = run_sql(folder, query).to_pandas()
    event_idx, student_idx = (
        np.unique(feedback[key], return_inverse=True)[1]
        for key in ("event_id", "student_id")
    )
    residuals = (feedback.rating - feedback.rating.mean()).to_numpy()
    event_bias = np.zeros(event_idx.max() + 1)
    for _ in range(200):
        rater_bias = np.bincount(student_idx, residuals - event_bias[event_idx]) / (
            np.bincount(student_idx) + 5
        )
        event_bias = np.bincount(event_idx, residuals - rater_bias[student_idx]) / (
            np.bincount(event_idx) + 5
        )
    scores = rater_adjusted_scores(spark, folder).toPandas().sort_values("event_id")
    assert list(scores.ratings) == list(np.bincount(event_idx))
    assert list(scores.adjusted_score) == pytest.approx(
        feedback.rating.mean() + event_bias, abs=1e-7
    )


def test_detects_planted_communities_despite_hub_event(spark, stage):
    rng = random.Random(5)
    groups = {student_id: student_id % 3 for student_id in range(1, 91)}
    edges = [
        (2 + 6 * group + offset, key)
        for key, group in groups.items()
        for offset in rng.sample(range(6), 5)
    ]
    edges += [(1, key) for key in groups]
    folder = stage(
        **parents(19, 90),
        registration=[ticket(i, *edge) for i, edge in enumerate(edges)],
    )
    result_df = audience_communities(spark, folder).select(
        "student_id", "community_id", "community_size", "events"
    )
    assert_rows(result_df, [(key, group or 3, 30, 6) for key, group in groups.items()])


def test_communities_converge_to_local_modularity_optimum(spark, messy):
    query = f"""
        SELECT DISTINCT student_id, event_id FROM ({load_sql("classified_tickets")})
        SEMI JOIN student USING (student_id) SEMI JOIN campus_event USING (event_id) WHERE is_active
    """
    edges = run_sql(messy, query).to_pandas()
    adjacency = pd.crosstab(edges.student_id, edges.event_id).to_numpy()
    modularity_matrix = adjacency * adjacency.sum() - np.outer(
        adjacency.sum(axis=1), adjacency.sum(axis=0)
    )
    communities = (
        audience_communities(spark, messy).toPandas().sort_values("student_id")
    )
    membership = pd.get_dummies(communities.community_id).to_numpy(int)

    # Assign each event to its best community. For some tie-break, reassigning students cannot improve modularity.
    gains = modularity_matrix.T @ membership
    rng = np.random.default_rng(0)
    assignments = (
        np.eye(gains.shape[1])[(gains + rng.random(gains.shape)).argmax(axis=1)]
        for _ in range(50)
    )
    assert any(
        (modularity_matrix @ assignment).max(axis=1).sum() == gains.max(axis=1).sum()
        for assignment in assignments
    )


@pytest.mark.parametrize(
    "job", [learning.predict_rating_from_comment, learning.student_segments]
)
def test_fit_raises_when_not_converged(spark, sample, monkeypatch, job):
    for module in ("models", "segments"):
        monkeypatch.setattr(f"quadrangle.plans.learning.{module}.MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        job(spark, sample)


def test_tighter_tolerance_does_not_change_predicted_ratings(spark, messy, monkeypatch):
    def predict_ratings() -> list[float]:
        return [
            row[-1]
            for row in collect_sorted_rows(
                learning.predict_rating_from_comment(spark, messy)
            )
        ]

    baseline = predict_ratings()
    monkeypatch.setattr("quadrangle.plans.learning.comments.TOLERANCE", 1e-12)
    assert predict_ratings() == pytest.approx(baseline, abs=1e-3)


def test_communities_cover_each_active_student_once(spark, messy):
    query = f"""
        SELECT student_id, count(DISTINCT event_id) FROM ({load_sql("classified_tickets")})
        SEMI JOIN student USING (student_id) SEMI JOIN campus_event USING (event_id) WHERE is_active GROUP BY ALL
    """
    communities = audience_communities(spark, messy).toPandas()
    assert_rows(
        communities[["student_id", "events"]].to_numpy().tolist(), run_sql(messy, query)
    )
    members = communities.groupby("community_id").student_id
    assert (members.transform("min") == communities.community_id).all()
    assert (members.transform("size") == communities.community_size).all()
    assert communities.loyalty.between(0, 1, inclusive="right").all()


def test_topic_weights_sum_to_one_despite_malformed_answers(spark, messy):
    topics = survey_suggestion_topics(spark, messy).toPandas()
    assert set(topics.example) == {"open earlier", "more chairs", "tab"}
    assert np.allclose(topics.groupby("organizer_id").weight.sum(), 1)


def test_extracts_and_weights_known_suggestion_topics(spark, stage):
    # Synthetic suggestions: mostly about food for organizer 1, only about transport for organizer 2.
    suggestions = [(1, "Free vegan snacks")] * 4 + [
        (1, "Vegan snacks please, and a late bus")
    ] * 2
    suggestions += [(2, "A late bus home! " * 50)] * 3 + [(2, "Juggling"), (2, "123")]
    responses = [
        {"survey_id": i, "event_id": event_id, "answers": json.dumps({"q3": text})}
        for i, (event_id, text) in enumerate(suggestions)
    ]
    folder = stage(
        campus_event=[event(1), event(2, organizer_id=2)],
        survey_response=responses + responses[:2],
    )
    assert_rows(
        survey_suggestion_topics(spark, folder),
        [
            (1, "vegan snacks", "free vegan snacks", 6, 0.75),
            (1, "late bus", "a late bus home", 2, 0.25),
            (2, "late bus", "a late bus home", 3, 0.75),
            (2, None, None, 1, 0.25),
        ],
    )


def test_topics_merge_related_phrases_and_ignore_filler_words(spark, stage):
    # Synthetic suggestions: each event has one topic with two phrasings, usually followed by "thanks".
    rng = random.Random(2)
    phrasings = [
        ("Cheaper entry", "Lower fee"),
        ("Late bus", "Bike racks"),
        ("Hot drinks", "Vegan snacks"),
    ]
    suggestions = [
        (
            event_id,
            rng.choices(phrasings[event_id % 3], [2, 1])[0]
            + rng.choice(["", ", thanks", ", thanks"]),
        )
        for event_id in list(range(12)) * 50
    ]
    responses = [
        {"survey_id": i, "event_id": key, "answers": json.dumps({"q3": text})}
        for i, (key, text) in enumerate(suggestions)
    ]
    topics_df = survey_suggestion_topics(
        spark,
        stage(campus_event=list(map(event, range(12))), survey_response=responses),
    )
    assert_rows(
        topics_df.where("theme IS NOT NULL").select("theme", "mentions"),
        [(primary.lower(), 200) for primary, _ in phrasings],
    )


@pytest.mark.parametrize(
    "name",
    [
        *learning.__all__,
        "audience_communities",
        "survey_suggestion_topics",
        "rater_adjusted_scores",
    ],
)
def test_empty_input_returns_empty_result(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
