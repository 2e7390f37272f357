import numpy as np
import pytest

from staffspan.llm.learning import fit_cumulative_logit, sample_labelled_docs
from staffspan.llm.sparse import build_count_matrix
from tests.checks import collect_sorted_rows
from tests.llm.corpus import make_docs_df, make_labels_df

WEIGHTS = np.array([2.0, -1.0, 0.0, 0.0])
THRESHOLDS = np.array([-0.5, 0.5, 2.0])


@pytest.fixture(scope="module")
def simulated():
    rng = np.random.default_rng(0)
    dense = rng.random((20_000, 4)) < 0.3
    ranks = np.searchsorted(THRESHOLDS, dense @ WEIGHTS + rng.logistic(size=len(dense)))
    return (
        build_count_matrix(*np.nonzero(dense), dense.shape),
        ranks,
        np.ones(len(dense)),
    )


def test_fit_recovers_true_parameters(simulated):
    weights, thresholds = fit_cumulative_logit(*simulated, lasso=0)
    assert weights == pytest.approx(WEIGHTS, abs=0.08)
    assert thresholds == pytest.approx(THRESHOLDS, abs=0.08)


def test_lasso_zeroes_uninformative_feature_weights(simulated):
    weights, _ = fit_cumulative_logit(*simulated, lasso=0.01)
    assert np.sign(weights).tolist() == [1, -1, 0, 0]


def test_sample_respects_limit_and_seed_and_drops_invalid_labels(spark):
    docs = make_docs_df(spark, [(n, "a") for n in range(50)] + [(1, "b"), (None, "c")])
    labels = make_labels_df(
        spark, "mark", [(1, 0), (1, 1), (2, None), (None, 1), (99, 1)]
    )
    assert collect_sorted_rows(
        sample_labelled_docs(docs, labels, "mark", 1, seed=0)
    ) == [(1, 1, "b")]

    labels = make_labels_df(spark, "mark", [(n, 0) for n in range(50)])
    sample, same_seed, other_seed = (
        collect_sorted_rows(sample_labelled_docs(docs, labels, "mark", 5, n))
        for n in (0, 0, 1)
    )
    assert len(sample) == 5 and sample == same_seed != other_seed
