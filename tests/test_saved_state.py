import os
import shutil

import pytest

from claimsight.operators import cleaning as C
from claimsight.operators import features as FE
from claimsight.plans import claim_features, sampling_jobs
from claimsight.sources.schemas import CATEGORICAL_COLUMNS
from claimsight.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root_dir, tmp_path_factory):
    """A table folder of its own, so that no other test has saved anything for it."""
    made = tmp_path_factory.mktemp("tables")
    for name in ("warranty_claims", "claim_requests", "model_predictions"):
        shutil.copy(os.path.join(data_root_dir, "sf0.001", f"{name}.parquet"), made)
    return str(made)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fitted_state_can_be_replayed(spark, folder):
    claims = read_table(spark, folder, "warranty_claims")
    assert claim_features.latest_state(spark, folder, "cleaning") is None
    cleaned = claim_features.clean_claims(spark, folder)
    state = claim_features.load_state(spark, claim_features.latest_state(spark, folder, "cleaning"))
    replayed = C.apply_cleaning(C.drop_duplicate_claims(claims), state)
    assert rows_of(replayed.select("claim_id", *CATEGORICAL_COLUMNS)) == rows_of(cleaned.select("claim_id", *CATEGORICAL_COLUMNS))
    scaled = claim_features.standard_scale(spark, folder)
    stats = claim_features.load_state(spark, claim_features.latest_state(spark, folder, "standard_scaler"))
    assert rows_of(FE.apply_scaling(claims, stats).select(scaled.columns)) == rows_of(scaled)


def test_splits_are_written_once(spark, folder, tmp_path):
    path = f"{tmp_path}/splits"
    first = rows_of(sampling_jobs.stratified_split(spark, folder, splits_path=path))
    written = sorted(os.listdir(path))
    assert {"split=test", "split=train", "split=validation"} <= set(written)
    assert rows_of(sampling_jobs.stratified_split(spark, folder, seed=7, splits_path=path)) == first
    assert rows_of(sampling_jobs.stratified_split(spark, folder)) == first
