"""Tests for domain posteriors on held-out labels and for fitted sampling rates against their targets."""

from collections import Counter

import numpy as np
import pytest

from tests.builders import row_multiset, make_df, rows
from tests.llm.corpora import LONG_TEXT, make_corpus
from tripmart.llm import queries
from tripmart.llm.domains import predict_domain_posterior, train_domain_model
from tripmart.llm.mixing import MixtureConfig, fit_rates, mix_documents, plan_mixture

LABEL_TYPES = {"doc_id": "bigint", "domain": "string"}
DOWNSAMPLING_MIXTURE = MixtureConfig(
    {"a": 0.92, "b": 0.06, "c": 0.02}, max_rate=1, may_fall_short=("b", "c")
)


def fit_document_rates(spark, sizes, posteriors, mixture):
    docs = spark.createDataFrame(
        zip(sizes.tolist(), posteriors.tolist()),
        "n_tokens long, posterior array<double>",
    )
    return fit_rates(docs.coalesce(2), list("abc"[: posteriors.shape[1]]), mixture).of(
        sizes, posteriors
    )


def test_rates_meet_targets_within_bounds(spark):
    rng = np.random.default_rng(10)
    sizes = rng.integers(1, 500, 2000)
    posteriors = rng.dirichlet([1.5, 0.4, 0.2], 2000)
    rates = fit_document_rates(
        spark,
        sizes,
        posteriors,
        MixtureConfig({"a": 4, "b": 3, "c": 3, "unknown": 9}, total_tokens=250_000),
    )
    assert rates.min() == 0 and 2 < rates.max() <= 4
    assert (rates * sizes) @ posteriors == pytest.approx(
        [100_000, 75_000, 75_000], abs=250
    )


def test_infeasible_target_yields_closest_mixture(spark):
    mixture = MixtureConfig({"a": 1, "b": 1}, total_tokens=1000, max_rate=2)
    assert fit_document_rates(
        spark, np.array([1000, 10]), np.eye(2), mixture
    ) == pytest.approx([0.5, 2], abs=0.01)
    with pytest.raises(ValueError, match="positive"):
        fit_document_rates(spark, np.array([1, 1]), np.eye(2), MixtureConfig({"c": 1}))


@pytest.mark.parametrize(
    ("may_fall_short", "rates"), [((), [0.1, 1]), (("b",), [1, 1])]
)
def test_underrepresented_domain_limits_mixture_unless_shortfall_is_allowed(
    spark, may_fall_short, rates
):
    mixture = MixtureConfig({"a": 1, "b": 1}, max_rate=1, may_fall_short=may_fall_short)
    assert fit_document_rates(
        spark, np.array([1000, 100]), np.eye(2), mixture
    ) == pytest.approx(rates, abs=0.01)


@pytest.mark.parametrize(
    ("sizes", "mixture", "tokens"),
    [
        (
            [850_000, 149_900, 100],
            DOWNSAMPLING_MIXTURE,
            [850_000, 850_000 * 6 / 92, 100],
        ),
        ([990_000, 9_900, 100], DOWNSAMPLING_MIXTURE, [990_000, 9_900, 100]),
        (
            [850_000, 149_900, 100],
            DOWNSAMPLING_MIXTURE._replace(total_tokens=490_100),
            [460_000, 30_000, 100],
        ),
        (
            [850_000, 149_900, 100],
            DOWNSAMPLING_MIXTURE._replace(total_tokens=900_000, may_fall_short=()),
            [828_000, 54_000, 100],
        ),
    ],
)
def test_tiny_domain_does_not_prevent_others_from_meeting_targets(
    spark, sizes, mixture, tokens
):
    assert fit_document_rates(
        spark, np.array(sizes), np.eye(3), mixture
    ) * sizes == pytest.approx(tokens, rel=0.001)


def test_fit_converges_to_fixed_point_when_targets_are_infeasible(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([0.17, 0.03], 300) * 0.9999
    posteriors = np.column_stack([posteriors, np.full(300, 0.0001)])
    available_tokens = sizes @ posteriors
    rates = fit_document_rates(spark, sizes, posteriors, DOWNSAMPLING_MIXTURE)
    residual = [
        available_tokens[0],
        available_tokens[0] * 6 / 92,
        available_tokens[2],
    ] - (rates * sizes) @ posteriors
    assert np.clip(
        rates + posteriors @ (residual / available_tokens), 0, 1
    ) == pytest.approx(rates, abs=1e-4)


def test_handles_edge_case_rows(spark):
    records = [
        (1, "sun sea"),
        (2, "tax law court"),
        (3, None),
        (4, " "),
        (5, LONG_TEXT),
        *[(None, "sun sea")] * 2,
    ]
    docs = make_corpus(spark, records)
    labels_df = make_df(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (5, None), (None, "c"), (99, "d")],
        LABEL_TYPES,
    )
    model = train_domain_model(docs, labels_df)
    mixture = MixtureConfig({"a": 1, "b": 1}, total_tokens=300_000, max_steps=2)
    assert model.domains == ["a", "b"]
    plan = plan_mixture(docs, model, mixture).orderBy("doc_id").collect()
    assert [row.n_tokens for row in plan] == [2, 2, 2, 3, 0, 0, 120_000]
    assert (
        plan[0] == plan[1]
        and plan[0].rate == plan[2].rate
        and plan[4].rate == plan[5].rate == 0
    )
    assert all(abs(row.copies - row.rate) < 1 for row in plan)
    mixed_df = mix_documents(docs, model, mixture)
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_keeps_all_documents_when_unlabelled_and_handles_empty_input(spark):
    docs = make_corpus(spark, [(1, "a"), (2, "b c")])
    empty_df = make_corpus(spark, [])
    model = train_domain_model(docs, make_df(spark, [], LABEL_TYPES))
    mixture = MixtureConfig({"a": 1})
    assert row_multiset(mix_documents(docs, model, mixture)) == row_multiset(docs)
    assert (
        rows(mix_documents(empty_df, model, mixture))
        == rows(plan_mixture(empty_df, model, mixture))
        == []
    )


def test_domain_model_is_accurate_on_held_out_split(spark, larger_data_dir):
    docs = queries.read_documents(spark, larger_data_dir)
    labels_df = spark.read.parquet(f"{larger_data_dir}/labels.parquet").selectExpr(
        "doc_id", "string(toxic) AS domain"
    )
    model = train_domain_model(docs, labels_df.where("doc_id % 3 > 0"))
    held_out_df = docs.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    predictions = rows(
        held_out_df.select(
            "domain", predict_domain_posterior(docs.text, model)["posterior"]
        )
    )
    assert (
        np.mean(
            [
                model.domains[np.argmax(posterior)] == domain
                for domain, posterior in predictions
            ]
        )
        > 0.93
    )


def test_query_meets_target_weights(spark, larger_data_dir):
    plan = queries.mixing_rates(spark, larger_data_dir).toPandas()
    assert (
        len(plan) == queries.read_documents(spark, larger_data_dir).count()
        and plan.rate.between(0, 4).all()
    )
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        token_shares = plan.n_tokens * plan[f"p_{domain}"] / plan.n_tokens.sum()
        assert (plan.rate * token_shares).sum() == pytest.approx(weight, abs=0.001)
        assert (plan.copies * token_shares).sum() == pytest.approx(weight, abs=0.06)
