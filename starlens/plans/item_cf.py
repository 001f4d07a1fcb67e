"""Item-based collaborative filtering (and its user-based transpose).

``triangular`` reproduces the project's own neighbourhood rule: pairs a < b
exist only when the higher item b is requested, each lower item keeps its k
best higher partners, a pair takes as many of the k slots as it has
co-raters, and the retained edges then serve both directions.
``symmetric`` is the textbook form: every item keeps its own k best partners
over the full similarity graph, one slot each, independent of the test set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators import neighbors as nb
from starlens.operators import similarity as sim
from starlens.operators import stats
from starlens.operators.nearest import nearest_items
from starlens.operators.predict import neighbor_evidence, predict_with_fallback
from starlens.session import checkpoint


@dataclass
class ItemCFParts:
    """Intermediate tables of one item-CF run (all lazy DataFrames)."""

    sample: DataFrame
    means: DataFrame
    overall: DataFrame
    centered: DataFrame
    norms: DataFrame
    cells: DataFrame
    similarity: DataFrame
    neighbors: DataFrame
    edges: DataFrame
    requests: DataFrame
    evidence: DataFrame
    predictions: DataFrame


def item_cf_parts(
    train: DataFrame,
    test: DataFrame,
    k: int = 2,
    fraction: float = 0.6,
    seed: int = 1,
    strategy: str = "triangular",
    user: str = "user_id",
    item: str = "business_id",
    mean_source: str = "item_mean",
    sample: DataFrame | None = None,
    target_rows: int = 5_000_000,
) -> ItemCFParts:
    """Build every stage of the item-CF job over ``train`` and ``test`` ratings.

    ``train`` and ``test`` need ``user``, ``item`` and ``stars``. ``sample``
    replaces the hash sample of ``train`` when given.
    """
    if strategy not in ("triangular", "symmetric"):
        raise ValueError("strategy must be 'triangular' or 'symmetric'")
    s = sample if sample is not None else stats.sample_ratings(
        train, fraction, seed, user=user, item=item
    )
    s = s.select(user, item, "stars")
    # Tables read by several later steps are checkpointed once, so the plan
    # does not recompute them per use and a lost executor costs one stage.
    means = checkpoint(stats.item_means(s, item))
    overall = stats.global_mean(s)
    centered = stats.center_ratings(s, means, item)
    norms = nb.number_items(stats.item_norms(s, item), item)
    cells = checkpoint(stats.user_item_sums(s, means, user, item))

    if strategy == "triangular":
        requested = test.select(item).distinct()
        graph = sim.item_similarity(cells, norms, requested, user, item, target_rows)
        best = nearest_items(cells, norms, k, requested, False, user, item)
        neigh = checkpoint(nb.name_items(nb.top_k_triangular(best, k), norms, item))
        edges = nb.triangular_edges(neigh)
    else:
        graph = sim.full_similarity(cells, norms, user, item, target_rows)
        best = nearest_items(cells, norms, k, None, True, user, item)
        neigh = checkpoint(nb.name_items(nb.top_k_symmetric(best, k), norms, item))
        edges = nb.symmetric_edges(neigh)

    requests = stats.request_pairs(test, user, item)
    evidence = neighbor_evidence(requests, edges, cells, user, item, target_rows)
    overall_value = overall.select("global_mean").scalar()
    predictions = predict_with_fallback(
        requests, evidence, means, overall_value, user, item, mean_source
    )
    return ItemCFParts(
        sample=s, means=means, overall=overall, centered=centered, norms=norms.drop("number"),
        cells=cells, similarity=nb.name_items(graph, norms, item), neighbors=neigh, edges=edges,
        requests=requests, evidence=evidence, predictions=predictions,
    )


def run_item_cf(train: DataFrame, test: DataFrame, **params) -> DataFrame:
    """Predictions ``user, item, prediction, source, n_evidence, weight_sum``."""
    return item_cf_parts(train, test, **params).predictions


def run_user_cf(
    train: DataFrame,
    test: DataFrame,
    k: int = 2,
    fraction: float = 0.6,
    seed: int = 1,
    strategy: str = "triangular",
    user: str = "user_id",
    item: str = "business_id",
    target_rows: int = 5_000_000,
) -> DataFrame:
    """User-based CF: the item pipeline with the roles of user and item exchanged.

    The sample is drawn on the original (user, item) pairs first; then users
    play the items' part: user means, user-user similarity over co-rated
    items, and the fallback is the user's mean (``user_mean``).
    """
    s = stats.sample_ratings(train, fraction, seed, user=user, item=item)
    return item_cf_parts(
        train, test, k=k, strategy=strategy, user=item, item=user,
        mean_source="user_mean", sample=s, target_rows=target_rows,
    ).predictions.select(user, item, "prediction", "source", "n_evidence", "weight_sum")
