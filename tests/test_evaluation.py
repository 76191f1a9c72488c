"""Hold-out metrics, fold assignment and score layouts."""

import math

import pytest
from repaycast.plans import evaluation as evp
from tests.compare import assert_same

CASES = [
    ("log_loss_eval", evp.log_loss_eval, evp.LOG_LOSS_EVAL_SQL),
    ("accuracy_eval", evp.accuracy_eval, evp.ACCURACY_EVAL_SQL),
    ("amount_rmse_eval", evp.amount_rmse_eval, evp.AMOUNT_RMSE_EVAL_SQL),
    ("class_probabilities_long", evp.class_probabilities_long, evp.CLASS_PROBABILITIES_LONG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)
