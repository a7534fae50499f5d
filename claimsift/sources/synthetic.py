"""Synthetic claims with a fraud label, for demos, load tests and training an initial model.

Every value is a deterministic function of the seed and the claim's sequence number, so any number
of claims can be generated in parallel, in batch or streaming mode, and reproduced exactly.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    element_at,
    expr,
    format_string,
    get,
    lit,
    log1p,
    sqrt,
    when,
)

from claimsift import schemas
from claimsift.functions import draws
from claimsift.functions.clock import timestamp_literal, to_utc_date
from claimsift.schemas import LABEL
from claimsift.sources.tables import conform_to_schema

SEED = 42
FRAUD_RATE = 0.05

# Fictional providers: id, billing NPI and region.
DEMO_PROVIDERS = (
    ("DEMO-ALDER", "9041730265", "WA"),
    ("DEMO-BIRCH", "9172408853", "MN"),
    ("DEMO-CEDAR", "9260815194", "CO"),
    ("DEMO-LARCH", "9385062471", "VT"),
    ("DEMO-MAPLE", "9413597028", "OR"),
    ("DEMO-ROWAN", "9528346710", "AZ"),
    ("DEMO-SUMAC", "9607153982", "TN"),
    ("DEMO-TUPELO", "9734281506", "LA"),
)
# Common ICD-10 diagnosis codes and CPT procedure codes.
DIAGNOSIS_CODES = ("F41.1", "G43.009", "J06.9", "L20.9", "N39.0", "R51.9", "Z00.00")
PROCEDURE_CODES = ("73560", "81002", "85025", "87880", "90471", "97110", "99203")
PLACES_OF_SERVICE = ("Office", "ER", "Inpatient", "Outpatient")
GENDERS = ("M", "F", "O")
STATUS_PROBABILITIES = {"SUBMITTED": 0.80, "PAID": 0.15, "DENIED": 0.05}
PATIENT_ID_RANGE = (10_000, 99_999)
AGE_RANGE = (0, 95)
DAYS_AGO_RANGES = {"service_date": (0, 120), "submission_date": (0, 30)}
SECOND_CODE_RATE = 1 / 3

# Amounts in dollars: most follow a folded normal distribution, a few are uniform high-cost outliers.
AMOUNT_MEAN, AMOUNT_DEVIATION = 300, 500
COSTLY_SHARE = 0.01
COSTLY_AMOUNTS = (5_000, 20_000)

# Fraud label: the risk score sums a sample from each matching rule's range, a baseline of up to 1.5
# times the fraud rate, and noise. Scores above the threshold are fraud; a few labels are flipped.
FRAUD_RISK_RULES = {
    "claim_amount > 5000": (0.30, 0.50),
    "patient_age < 5 AND claim_amount > 8000": (0.25, 0.40),
    "place_of_service = 'ER' AND claim_amount > 7000": (0.15, 0.30),
    "abs(datediff(submission_date, service_date)) > 60": (0.10, 0.25),
}
BASE_FACTOR = 1.5
NOISE_RANGE = (-0.1, 0.1)
FRAUD_THRESHOLD_RANGE = (0.48, 0.52)
LABEL_FLIP_RATE = 0.02

# Fraction of each column's values that are set to null after labelling.
NULL_RATES = {
    "patient_age": 0.05,
    "service_date": 0.08,
    "submission_date": 0.08,
    "place_of_service": 0.03,
    "patient_gender": 0.05,
    "provider_region": 0.03,
}

_SERIAL = "serial"


@dataclass(frozen=True)
class ClaimGenerator:
    """Generates synthetic claims that match the incoming claims schema."""

    seed: int = SEED
    fraud_rate: float = FRAUD_RATE

    def batch(self, spark: SparkSession, count: int, now: datetime) -> DataFrame:
        """Generate ``count`` claims for the demo providers, with ``now`` as the ingest time."""
        sequence_df = (
            spark.range(count)
            .toDF(_SERIAL)
            .withColumn("ingest_ts", timestamp_literal(now))
        )
        return self._claims(self._with_demo_provider(sequence_df))

    def stream(self, spark: SparkSession, claims_per_second: int) -> DataFrame:
        """Generate an unbounded stream of claims for the demo providers."""
        rate_df = (
            spark.readStream.format("rate")
            .option("rowsPerSecond", claims_per_second)
            .load()
        )
        sequence_df = rate_df.withColumnsRenamed(
            {"value": _SERIAL, "timestamp": "ingest_ts"}
        )
        return self._claims(self._with_demo_provider(sequence_df))

    def _with_demo_provider(self, df: DataFrame) -> DataFrame:
        names = ("provider_id", "billing_npi", "provider_region")
        columns = zip(names, zip(*DEMO_PROVIDERS))
        return df.withColumns(
            {name: self._one_of("provider", values) for name, values in columns}
        )

    def _claims(self, df: DataFrame) -> DataFrame:
        today = to_utc_date("ingest_ts")
        claim_columns = {
            "claim_id": draws.deterministic_id(f"synthetic claim/{self.seed}", _SERIAL),
            "patient_id": format_string(
                "PAT-%d", self._whole("patient", *PATIENT_ID_RANGE)
            ),
            "claim_amount": self._amount(),
            "diagnosis_codes": self._codes("diagnosis", DIAGNOSIS_CODES),
            "procedure_codes": self._codes("procedure", PROCEDURE_CODES),
            "claim_status": self._weighted("status", STATUS_PROBABILITIES),
            "patient_age": self._whole("age", *AGE_RANGE),
            "patient_gender": self._one_of("gender", GENDERS),
            "place_of_service": self._one_of("place", PLACES_OF_SERVICE),
            "notes": lit("Synthetic claim"),
            **{
                name: today - self._whole(name, *bounds)
                for name, bounds in DAYS_AGO_RANGES.items()
            },
        }
        masked_columns = {
            name: when(self._between(f"keep {name}") >= null_rate, col(name))
            for name, null_rate in NULL_RATES.items()
        }
        claims = (
            df.withColumns(claim_columns)
            .withColumn(LABEL, self._label())
            .withColumns(masked_columns)
        )
        return conform_to_schema(claims, schemas.INCOMING_CLAIMS)

    def _amount(self) -> Column:
        # The Box-Muller transform converts two uniform samples into a normal sample.
        radius = sqrt(-2 * log1p(-self._between("amount radius")))
        normal = radius * cos(self._between("amount angle", 0, math.tau))
        amount = when(
            self._between("costly") < COSTLY_SHARE,
            self._between("costly amount", *COSTLY_AMOUNTS),
        ).otherwise(F.abs(AMOUNT_MEAN + AMOUNT_DEVIATION * normal))
        return F.round(amount, 2)

    def _label(self) -> Column:
        risk_terms = [
            expr(condition).cast("int") * self._between(condition, *bounds)
            for condition, bounds in FRAUD_RISK_RULES.items()
        ]
        risk_terms.append(self._between("base", 0, BASE_FACTOR * self.fraud_rate))
        risk_terms.append(self._between("noise", *NOISE_RANGE))
        is_fraud = sum(risk_terms) > self._between("cut-off", *FRAUD_THRESHOLD_RANGE)
        return (is_fraud != (self._between("flip") < LABEL_FLIP_RATE)).cast("bigint")

    def _codes(self, salt: str, values: Sequence[str]) -> Column:
        codes = lit(list(values))
        first = self._whole(f"first {salt}", 0, len(values) - 1)
        second = (first + self._whole(f"second {salt}", 1, len(values) - 1)) % len(
            values
        )
        length = 1 + (self._between(f"{salt} count") < SECOND_CODE_RATE).cast("int")
        return F.slice(array(get(codes, first), get(codes, second)), 1, length)

    def _between(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        return low + (high - low) * draws.uniform(self.seed, salt, _SERIAL)

    def _whole(self, salt: str, low: int, high: int) -> Column:
        return (
            low + draws.random_index(high - low + 1, self.seed, salt, _SERIAL)
        ).cast("int")

    def _one_of(self, salt: str, values: Sequence[str]) -> Column:
        return element_at(lit(list(values)), self._whole(salt, 1, len(values)))

    def _weighted(self, salt: str, weights: Mapping[str, float]) -> Column:
        sample = self._between(salt, 0, sum(weights.values()))
        bounds = zip(weights, accumulate(weights.values()))
        return coalesce(*(when(sample <= bound, value) for value, bound in bounds))
