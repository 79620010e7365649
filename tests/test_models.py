"""Test approximations against exact results and evaluate models on held-out data."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from idlewatch.models.classifier import fit_and_store, score
from idlewatch.models.failures import predict_delivery_failure
from idlewatch.models.inactivity import predict_inactivity
from idlewatch.models.response import predict_notice_response
from idlewatch.models.scorecard import evaluate_scores, prediction_scorecard
from idlewatch.models.segments import FEATURES, usage_segments
from idlewatch.models.takeovers import suspicious_returns
from idlewatch.plans.activity import approx_active_accounts
from idlewatch.plans.ledgers import approx_ledger_screen
from idlewatch.plans.people import match_duplicate_people
from idlewatch.plans.reports import approx_idle_quantiles, audit_sample
from tests.builders import RUN_DATE, receipt, generate_dirty_tables, write_tables
from tests.helpers import assert_same_rows, query, collect_tuples

DATA_FIXTURES = ["large_data", "untidy_data"]


@pytest.fixture(params=DATA_FIXTURES)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = labels.sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_active_account_estimates(spark, folder):
    expected = query(
        folder,
        """SELECT midnight::DATE, days, count(*) FILTER (login_at > midnight - to_days(days))
        FROM (
            SELECT midnight, login_at, unnest([30, 90, 120]) AS days
            FROM generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t (midnight)
            LEFT JOIN sign_ins ON login_at <= midnight AND midnight < coalesce(next_at, 'infinity')
        ) GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_tuples(approx_active_accounts(spark, folder))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    assert [row[2] for row in estimates] == pytest.approx(
        [r[2] for r in expected], rel=0.03, abs=3
    )


def test_quantile_estimates(spark, folder):
    days_sql = "SELECT area, list(dias_inactivo) FROM accounts WHERE login_state = 'ok' GROUP BY area"
    days_by_area = dict(query(folder, days_sql))
    rows = approx_idle_quantiles(spark, folder).collect()
    assert {row.area: row.n_accounts for row in rows} == {
        a: len(v) for a, v in days_by_area.items()
    }
    for row in rows:
        values = np.array(days_by_area[row.area])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_ledger_screen_is_compact_with_no_false_negatives(spark, folder, tmp_path):
    screened = dict(
        collect_tuples(approx_ledger_screen(spark, folder, output_dir=str(tmp_path)))
    )
    routes = (
        "SELECT recipient, route FROM envelopes WHERE kind = 'user' AND recipient <> ''"
    )
    routes = dict(query(folder, routes))
    assert screened.keys() == routes.keys()
    assert all(
        screened[address] for address, route in routes.items() if route == "skipped"
    )
    false_positive_flags = [
        screened[address] for address, route in routes.items() if route == "due"
    ]
    assert sum(false_positive_flags) <= max(3, 0.02 * len(false_positive_flags))
    [(n_entries,)] = query(folder, "SELECT count(*) FROM user_ledger")
    size_bytes = sum(
        file.stat().st_size for file in (tmp_path / "ledger_summary").iterdir()
    )
    assert size_bytes <= 4 * n_entries + 4096


def test_audit_sample_has_exact_sizes_and_weights(spark, folder):
    candidates = query(
        folder,
        """SELECT src_pos, id_usuario, area, estado, dias_inactivo,
        count(*) OVER (PARTITION BY area, estado) FROM accounts WHERE estado <> 'Activo'""",
    )
    sample = collect_tuples(audit_sample(spark, folder))
    assert len({row[:6] for row in sample} & set(candidates)) == len(sample)
    assert Counter(row[2:4] for row in sample) == {
        row[2:4]: min(20, row[5]) for row in candidates
    }
    assert sum(row[6] for row in sample) == pytest.approx(len(candidates))


def test_audit_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    users = [(n, n, None, None, None, None, f"area{n // 100}") for n in range(20_000)]
    ordered_dir = write_tables(tmp_path / "forward", users_raw=users)
    reversed_dir = write_tables(tmp_path / "backward", users_raw=users[::-1])
    sample = collect_tuples(audit_sample(spark, ordered_dir), "src_pos")
    assert sample == collect_tuples(audit_sample(spark, reversed_dir), "src_pos")
    assert sample != collect_tuples(audit_sample(spark, ordered_dir, seed=1), "src_pos")
    decile_counts = Counter(position % 100 // 10 for (position,) in sample)
    assert list(decile_counts.values()) == pytest.approx([400] * 10, abs=70)


def test_model_is_calibrated_with_skewed_features(spark, tmp_path):
    row_id = col("id")
    level = when(row_id % 50 == 0, 2).when(row_id % 10 == 1, 1).otherwise(0)
    label = pmod(xxhash64(row_id), 100) < lit([20, 50, 80])[level]
    train_df = spark.range(300_000).select(
        level.alias("level"), label.alias("happened")
    )
    features = {"x": col("level")}
    path = str(tmp_path / "model")
    fit_and_store(train_df, features, "happened", path)
    scored_df = score(train_df.select("level").distinct(), features, path, "chance")
    assert [prob for _, prob in collect_tuples(scored_df)] == pytest.approx(
        [0.2, 0.5, 0.8], abs=0.02
    )


def test_inactivity_model_outperforms_days_idle_baseline(spark, large_data):
    rows = collect_tuples(predict_inactivity(spark, large_data))
    reference_sql = """SELECT id_usuario, date_sub('day', max(login_at) FILTER (
            login_at < '2025-04-01' AND received_at < '2025-04-01'
        ), TIMESTAMP '2025-04-01') AS days,
        count(*) FILTER (login_at >= '2025-04-01' AND login_at < '2025-06-30') = 0
        FROM logins WHERE id_usuario IS NOT NULL GROUP BY id_usuario HAVING days < 90"""
    assert_same_rows([row[:3] for row in rows], query(large_data, reference_sql))
    _, idle_days, labels, scores = zip(*rows)
    assert area_under_curve(labels, scores) > area_under_curve(labels, idle_days) + 0.02
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.02)


def test_response_model_on_holdout_run(spark, large_data):
    rows = collect_tuples(predict_notice_response(spark, large_data))
    reference_sql = """SELECT id_usuario, sent_at, EXISTS (FROM logins l WHERE l.id_usuario = n.id_usuario
            AND login_at > sent_at AND login_at <= sent_at + INTERVAL 336 HOUR)
        FROM notices n WHERE run_date = '2025-05-31'"""
    assert_same_rows([row[:3] for row in rows], query(large_data, reference_sql))
    *_, labels, scores = zip(*rows)
    assert area_under_curve(labels, scores) > 0.72
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)


def test_delivery_failure_model_on_holdout_run(spark, large_data):
    rows = collect_tuples(predict_delivery_failure(spark, large_data))
    reference_sql = """SELECT kind, entity_id, recipient, outcome = 'failed' FROM outcomes
        WHERE run_date = '2025-06-30' AND outcome <> 'pending'"""
    assert_same_rows([row[:4] for row in rows], query(large_data, reference_sql))
    *_, labels, scores = zip(*rows)
    assert area_under_curve(labels, scores) > 0.77
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.04)


def without_later_logins(tables):
    cutoff = datetime(2025, 4, 1)
    return {
        "logins": [row for row in tables["logins"] if row[2] and max(row[2:4]) < cutoff]
    }


def without_the_answers(tables):
    notice_date = datetime(2025, 5, 31)
    return {
        "logins": [row for row in tables["logins"] if row[2] and row[2] < notice_date]
    }


def with_other_outcomes(tables):
    def invert_outcome(row):
        return (*row[:5], not row[5], "otro", row[7]) if row[5] is not None else row

    return {
        "receipts": [
            invert_outcome(r) if r[1] >= RUN_DATE else r for r in tables["receipts"]
        ]
    }


@pytest.mark.parametrize(
    ("job", "change_the_future"),
    [
        (predict_inactivity, without_later_logins),
        (predict_notice_response, without_the_answers),
        (predict_delivery_failure, with_other_outcomes),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, job, change_the_future):
    tables = generate_dirty_tables(seed=3)
    modified_dir = write_tables(
        tmp_path / "changed", **tables | change_the_future(tables)
    )
    rows = collect_tuples(
        job(spark, write_tables(tmp_path / "data", **tables), model_dir=f"{tmp_path}/m")
    )
    modified_rows = collect_tuples(job(spark, modified_dir))
    assert [row[-2] for row in rows] != [row[-2] for row in modified_rows]
    assert [row[-1] for row in rows] == [row[-1] for row in modified_rows]
    assert all(0 <= row[-1] <= 1 for row in rows)
    assert Path(tmp_path, "m", "metadata").is_dir()


def test_evaluation_metrics_match_brute_force(spark):
    rng = random.Random(8)
    scores = [
        rng.choice([0.0, 0.25, 0.25, 1.0, round(rng.random(), 6)]) for _ in range(400)
    ]
    cases = [(rng.random() < 0.1 + value / 2, value) for value in scores]
    rows = [("mixed", *case) for case in cases] + [("one label", True, 0.5)]
    concordance = [
        (pos > neg) + (pos == neg) / 2 for a, pos in cases for b, neg in cases if a > b
    ]
    labels = np.array([label for label, _ in cases])
    means = [
        float(np.mean(values))
        for values in (labels, scores, concordance, (labels - scores) ** 2)
    ]
    metrics_df = evaluate_scores(
        spark.createDataFrame(rows, "model STRING, label BOOLEAN, score DOUBLE")
    )
    expected = [("mixed", 400, *means), ("one label", 1, 1.0, 0.5, None, 0.25)]
    assert_same_rows(collect_tuples(metrics_df), expected)


def test_scorecard_computes_metrics_per_model(spark, untidy_data):
    metrics_by_model = {
        row.model: row for row in prediction_scorecard(spark, untidy_data).collect()
    }
    assert len(metrics_by_model) == 3
    *_, labels, scores = zip(
        *collect_tuples(predict_delivery_failure(spark, untidy_data))
    )
    row = metrics_by_model["predict_delivery_failure"]
    assert (row.n_cases, row.auc) == (
        len(scores),
        pytest.approx(area_under_curve(labels, scores)),
    )


def test_segments_are_compact(spark, folder):
    segments_df = usage_segments(spark, folder)
    reference_sql = """SELECT id_usuario, ln(1 + count(DISTINCT login_at::DATE)) / ln(366),
        least(greatest(date_sub('day', max(login_at), TIMESTAMP '2025-06-30'), 0), 120) / 120,
        avg((isodow(login_at) > 5)::INT), avg((hour(login_at) < 8 OR hour(login_at) >= 18)::INT)
        FROM sign_ins GROUP BY id_usuario"""
    assert_same_rows(
        collect_tuples(segments_df.drop("segment")), query(folder, reference_sql)
    )
    matrix = np.array(collect_tuples(segments_df, "segment", *FEATURES))
    segments, points = matrix[:, 0], matrix[:, 1:]
    assert set(segments) == {0, 1, 2, 3}
    distances = [
        np.linalg.norm(points - points[segments == s].mean(0), axis=1) for s in range(4)
    ]
    assert np.mean(np.argmin(distances, axis=0) == segments) >= 0.97


@pytest.mark.parametrize("n_points", [1, 4])
def test_rare_usage_patterns_form_separate_segments(spark, tmp_path, n_points):
    times = [datetime(2025, 6, 2 + n, 9) for n in [0] * 3000 + list(range(n_points))]
    data_dir = write_tables(
        tmp_path, logins=[(n, n, ts, ts) for n, ts in enumerate(times)]
    )
    points = set(collect_tuples(usage_segments(spark, data_dir), "idleness", "segment"))
    assert sorted(segment for _, segment in points) == list(range(n_points))


def test_each_reactivation_is_scored_once(spark, folder):
    scored_df = suspicious_returns(spark, folder)
    reference_sql = """SELECT id_usuario, next_at, date_sub('day', login_at, next_at) AS days, (
            SELECT count(DISTINCT login_id) FROM logins l
            WHERE l.id_usuario = s.id_usuario AND l.login_at <= s.login_at)
        FROM sign_ins s WHERE days >= 90"""
    rows = collect_tuples(
        scored_df, "id_usuario", "login_at", "idle_days", "n_earlier_logins", "score"
    )
    assert_same_rows([row[:4] for row in rows], query(folder, reference_sql))
    assert np.isfinite([row[4] for row in rows]).all()


def test_takeovers_score_above_returning_owners(spark, tmp_path):
    # Synthetic logins: every tenth account is taken over by someone with their own login profile.
    rng, logins = random.Random(7), []

    def generate_profile():
        return rng.choice(["web", "movil", "vpn"]), rng.randrange(24)

    def add_login(account_id, day, channel, hour):
        ts = datetime(2024, 7, 1) + timedelta(days=day, hours=rng.gauss(hour, 1))
        logins.append(
            (len(logins), account_id, ts, ts, channel if rng.random() < 0.9 else "api")
        )

    for account_id in range(400):
        owner_profile = generate_profile()
        for day in rng.sample(range(100), 20):
            add_login(account_id, day, *owner_profile)
        add_login(
            account_id,
            250,
            *(generate_profile() if account_id % 10 == 0 else owner_profile),
        )
    notices = [receipt(1, "user", 1, True, run_date=date(2025, 2, 28))]
    scored_df = suspicious_returns(
        spark, write_tables(tmp_path, logins=logins, receipts=notices)
    )
    account_ids, scores, after_notice = zip(
        *collect_tuples(scored_df, "id_usuario", "score", "after_notice")
    )
    assert (
        area_under_curve([account_id % 10 == 0 for account_id in account_ids], scores)
        > 0.9
    )
    assert after_notice == tuple(account_id == 1 for account_id in range(400))


def test_matches_duplicates_across_spelling_variants(spark, tmp_path):
    # Synthetic data: accounts 1 to 7 belong to one person; the rest belong to distinct people.
    recent, old = "20/06/2025", "01/01/2025"
    accounts = [
        ("Ana Núñez Soto", "ana.nunez@example.com", old),
        ("NUNEZ, Ana", " Ana.Nunez@Example.com", recent),
        ("Ana Núñez <b>", "ana.nuñes@example.com", old),
        ("Anna Núñez", "ana.nunez@example.com", "01/06/2025"),
        (None, "ana.nunez@example.com", None),
        ("Ana Núñez", "equipo1@example.com", old),
        ("Ana Núñez", "ana.nunez@exmple.com", old),
        ("Ana Núñez", "ana.nunez2@example.com", old),
        ("Ana Núñez", "ana.nunez3@example.com", old),
        ("Ana Núñez", "equipo1@example.com", old),
        ("Luis Rojas", "ana.nunez@example.com", old),
        (None, "mesa.ayuda@example.com", old),
        ("", "mesa.ayuda@example.com", old),
    ]
    data_dir = write_tables(
        tmp_path,
        users_raw=[(n, n, *account) for n, account in enumerate(accounts, 1)],
        roster_history=[
            (1, date(2025, 1, 31), 6, "Ana Núñez", "ana.nunez@example.com"),
            (2, date(2025, 1, 31), 0, "Ana Núñez", "ana.nunez@example.com"),
        ],
    )
    matches_df = match_duplicate_people(spark, data_dir)
    assert collect_tuples(
        matches_df, "id_usuario", "person_id", "n_accounts", "keep_id", "closable"
    ) == [(n, 1, 7, 2, n not in (2, 4)) for n in range(1, 8)]


def test_matches_duplicates_despite_name_collisions(spark, tmp_path):
    # Synthetic data: a small name pool forces collisions. Every tenth person has a second account.
    rng = random.Random(9)
    accounts = []
    name_counts = Counter()

    def generate_name() -> str:
        return "".join(
            rng.choice("bcdlmnrstvz") + rng.choice("aeiou") for _ in range(3)
        )

    def add_typo(text: str) -> str:
        index = rng.randrange(6)
        return text[:index] + rng.choice(["", "x"]) + text[index + 1 :]

    given_names, surnames = ([generate_name() for _ in range(n)] for n in (40, 60))
    for person_id in range(1500):
        given_name = rng.choice(given_names)
        surname = rng.choice(surnames)
        name_counts[given_name, surname] += 1
        name = f"{given_name} {surname}"
        address = (
            f"{given_name}.{surname}{name_counts[given_name, surname]}@example.com"
        )
        accounts.append((person_id, name.title(), address))
        variants = [
            (f"{surname}, {given_name}", add_typo(address)),
            (name.replace("a", "á").upper(), f" {address.upper()}"),
            (f"{add_typo(name)} (externo)", address),
        ]
        if person_id % 10 == 0:
            accounts.append((10_000 + person_id, *rng.choice(variants)))
    data_dir = write_tables(
        tmp_path, users_raw=[(n, *row) for n, row in enumerate(accounts)]
    )
    matches = collect_tuples(
        match_duplicate_people(spark, data_dir), "person_id", "id_usuario"
    )
    assert matches == [
        (n, n + offset) for n in range(0, 1500, 10) for offset in (0, 10_000)
    ]


def test_weak_matches_are_not_closable(spark, tmp_path):
    # Synthetic data: account 2 has no name, and one of its three rows has a colleague's address.
    accounts = [
        (1, "Luis Rojas", "luis.rojas@example.com"),
        (2, None, "luis.rojas@example.com"),
        (2, None, "olga.pinto@example.com"),
        (2, "", "Olga.Pinto@example.com"),
        (3, "Eva Díaz Mora", "eva.diaz@example.com"),
        (4, "Diaz Mora, Eva", "equipo1@example.com"),
        (5, "Iris Paz León", "iris.paz@example.com"),
        (6, "Iris Paz León", "iris.paz2@example.com"),
        *[(n, "Juan Soto Vera", None) for n in (7, 8, 9)],
    ]
    data_dir = write_tables(
        tmp_path, users_raw=[(n, *row) for n, row in enumerate(accounts)]
    )
    matches_df = match_duplicate_people(spark, data_dir)
    assert collect_tuples(matches_df, "id_usuario", "evidence", "closable") == [
        (3, "name", False),
        (4, "name", False),
    ]


def test_shared_name_prefix_is_not_enough_to_match(spark, tmp_path):
    # Synthetic data: only the last two accounts are duplicates, with a very long name and address.
    long_name = "Eva " + " ".join(
        f"{a}{b}lar" for a in "bcdfgmprst" * 20 for b in "aeiou"
    )
    long_address = long_name.lower().replace(" ", ".")
    accounts = [
        ("Juan Carlos Pérez", "juancarlos.p"),
        ("Juan Carlos Gómez", "juancarlos.g"),
        ("Juan Soto Vera", "juan.soto.v"),
        ("Juan Soto Mora", "juan.soto.m"),
        ("Mario Rojas Paz", "familia.rojas"),
        ("María Rojas León", "familia.rojas"),
        ("María Rojas Paz", "familia.rojas"),
        ("Olga Pinto", "olga.pinto.ab"),
        ("Olga Pinto", "olga.pinto.bc"),
        (f"{long_name} Vera Díaz Soto", long_address),
        (f"{long_name} Mora", long_address),
        (f"{long_name} Mora", long_address[:-1]),
    ]
    rows = [
        (n, n, name, f"{local_part}@example.com")
        for n, (name, local_part) in enumerate(accounts)
    ]
    matches_df = match_duplicate_people(spark, write_tables(tmp_path, users_raw=rows))
    assert collect_tuples(matches_df, "id_usuario", "closable") == [
        (10, True),
        (11, False),
    ]


def test_ambiguous_short_name_matches_are_not_closable(spark, tmp_path):
    # Synthetic data.
    names = ["Juan Soto Vera", "Juan Soto", "Juan Soto Mora"]
    rows = [(n, n, name, "juan.soto@example.com") for n, name in enumerate(names)]
    matches_df = match_duplicate_people(spark, write_tables(tmp_path, users_raw=rows))
    assert (
        collect_tuples(matches_df, "evidence", "closable")
        == [("conflicting_names", False)] * 3
    )


def test_unusual_login_hour_is_not_suspicious_after_notice(spark, tmp_path):
    # Synthetic logins: two morning users reactivate at night; a third always logs in at night.
    logins = []
    for account_id, hour in ((1, 9), (2, 9), (3, 23)):
        times = [datetime(2024, 10, day, hour) for day in range(1, 29)] + [
            datetime(2025, 3, 3, 23)
        ]
        logins += [
            (100 * account_id + n, account_id, ts, ts, "web")
            for n, ts in enumerate(times)
        ]
    notices = [receipt(1, "user", 1, True, run_date=date(2025, 2, 28))]
    scored_df = suspicious_returns(
        spark, write_tables(tmp_path, logins=logins, receipts=notices)
    )
    scores = dict(collect_tuples(scored_df, "id_usuario", "score"))
    assert scores[1] == pytest.approx(0) and scores[2] > 2 and scores[3] < 0
