"""Test the synthetic claim generator's distributions, schema and reproducibility."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if

from claimsift import schemas
from claimsift.schemas import LABEL
from claimsift.sources.synthetic import ClaimGenerator
from tests.support import NOW

CLAIM_COUNT = 200_000

EXPECTED_RATES = {
    "claim_amount >= 5000": 0.01,
    "claim_amount < 300": 0.381,
    "claim_status = 'PAID'": 0.15,
    "claim_status = 'DENIED'": 0.05,
    "provider_id = 'DEMO-ROWAN' AND billing_npi = '9528346710'": 1 / 8,
    "place_of_service = 'ER'": 0.97 / 4,
    "size(procedure_codes) = 2": 1 / 3,
    "patient_age IS NULL": 0.05,
    "service_date IS NULL": 0.08,
    "service_date IS NULL AND submission_date IS NULL": 0.08**2,
    "provider_region IS NULL": 0.03,
    f"{LABEL} = 1 AND claim_amount <= 5000": 0.99 * 0.02,
    f"{LABEL} = 1": 0.026,
}


@pytest.fixture(scope="module")
def claims(spark):
    return ClaimGenerator().batch(spark, CLAIM_COUNT, NOW)


def test_generated_claims_match_expected_rates(claims):
    counts = claims.select(
        *(count_if(F.expr(condition)) for condition in EXPECTED_RATES)
    ).first()
    for (condition, rate), count in zip(EXPECTED_RATES.items(), counts):
        assert count / CLAIM_COUNT == pytest.approx(
            rate, abs=4 * (rate / CLAIM_COUNT) ** 0.5
        ), condition


def test_schema_value_ranges_and_uniqueness(claims):
    assert claims.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.INCOMING_CLAIMS
    ]
    expected_ranges = {
        "patient_age": (0, 95),
        "service_date": ("2025-03-03", "2025-07-01"),
        "submission_date": ("2025-06-01", "2025-07-01"),
        "length(claim_id)": (36, 36),
    }
    for expr, bounds in expected_ranges.items():
        assert claims.selectExpr(f"min({expr})", f"max({expr})").first() == bounds
    assert claims.select("claim_id").distinct().count() == CLAIM_COUNT
    assert claims.filter("diagnosis_codes != array_distinct(diagnosis_codes)").isEmpty()


def test_high_cost_claims_for_young_children_have_high_fraud_rate(claims):
    high_cost_df = claims.filter("patient_age < 5 AND claim_amount > 8000")
    assert high_cost_df.select(avg(LABEL)).first()[0] > 0.9


def test_seed_determines_generated_claims(spark, claims):
    assert ClaimGenerator().batch(spark, 50, NOW).exceptAll(claims).isEmpty()
    assert (
        ClaimGenerator(seed=1).batch(spark, 50, NOW).join(claims, "claim_id").isEmpty()
    )


def test_stream_schema_matches_batch_schema(spark, claims):
    stream_df = ClaimGenerator().stream(spark, claims_per_second=10)
    assert stream_df.isStreaming and stream_df.dtypes == claims.dtypes
