"""Error reports, recommendation quality and approximate dashboards against plain Python over the same rows."""

import math
from collections import Counter, defaultdict

import pytest

from starlens.plans import review_jobs

BANDS = [("0", 0), ("1-4", 1), ("5-19", 5), ("20-99", 20), ("100+", 100)]


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def clean(spark, tables):
    return review_jobs.clean_reviews_job(spark, tables).collect()


def _rmse(errors):
    return math.sqrt(sum(e * e for e in errors) / len(errors))


def _means(train):
    by_item = defaultdict(list)
    for _, b, s in train:
        by_item[b].append(s)
    overall = sum(s for *_, s in train) / len(train)
    return defaultdict(lambda: overall, {b: sum(own) / len(own) for b, own in by_item.items()})


def test_approximate_dashboards_stay_within_their_bounds(spark, tables, clean):
    users = defaultdict(set)
    for r in clean:
        users[r.business_id].add(r.user_id)
    estimates = {r.business_id: r.n_users_est for r in review_jobs.distinct_reviewers_approx(spark, tables).collect()}
    assert set(estimates) == set(users)
    assert all(abs(n - len(users[b])) <= 0.1 * len(users[b]) for b, n in estimates.items())

    counts = Counter(r.user_id for r in clean)
    top = {r.user_id: r.n_reviews_est for r in review_jobs.top_reviewers_approx(spark, tables).collect()}
    assert {u for u, n in counts.items() if n >= 0.001 * len(clean)} <= set(top)
    assert all(counts[u] >= 0.0005 * len(clean) and abs(n - counts[u]) <= 0.0001 * len(clean) for u, n in top.items())

    cities = {r.business_id: r.city_key for r in review_jobs.normalize_business_locations(spark, tables).collect()}
    stars = defaultdict(list)
    for r in clean:
        if r.business_id in cities:
            stars[cities[r.business_id]].append(r.stars)
    rows = review_jobs.star_quantiles_approx_by_city(spark, tables).collect()
    assert {r.city_key: r.n_reviews for r in rows} == {c: len(own) for c, own in stars.items()}
    for r in rows:
        own = stars[r.city_key]
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            below, upto = sum(s < value for s in own), sum(s <= value for s in own)
            assert below - 0.01 * len(own) <= q * len(own) <= upto + 0.01 * len(own) and value in own
