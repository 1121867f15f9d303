"""Resolve each fact's school code and year to the surrogate key of a school version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import SCHOOL, SCHOOL_YEAR, YEAR
from boletim.operators.constraints import Constraint
from boletim.operators.joins import broadcast_or_salted_join, union_all
from boletim.plans import job
from boletim.plans.history.school_versions import school_versions
from boletim.session import materialize, new_scratch_path
from boletim.sources import storage
from boletim.sources.tables import read_tables
from boletim.warehouse.keys import generate_surrogate_key, write_with_last_key
from boletim.warehouse.mapping import star_mappings
from boletim.warehouse.table import Table

KEY = "sk_escola"
UNKNOWN_SCHOOL = 0

_VERSION = [SCHOOL, "valid_from"]


@job
def fact_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each enrolment fact the surrogate key of the school version valid in its year."""
    model = KeyedEnrolments(spark, new_scratch_path(spark, "keyed_enrolments"))
    model.load(**read_tables(spark, data_dir, "matricula", "escola"))
    return model.facts.read()


class KeyedEnrolments:
    """An SCD Type 2 school dimension (`history`) and the enrolment `facts` that reference it.

    A version's natural key is its school code and first year, and its surrogate key is stable
    across loads. Versions no longer in the census are soft-deleted with `is_withdrawn`. Each stored
    fact therefore always matches exactly one dimension row, even if a load fails between the two
    table writes.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        constraints = [Constraint((KEY,))]
        self.history = Table(
            spark, storage.join(location, "school_history"), constraints=constraints
        )
        self.facts = Table(spark, storage.join(location, "enrolments"), [YEAR])

    def load(self, matricula: DataFrame, escola: DataFrame) -> None:
        """Reload both tables. Facts with no matching version get the `UNKNOWN_SCHOOL` key, 0."""
        self._load_history(escola)
        key_lookup = materialize(
            self.history.read()
            .filter("NOT is_withdrawn")
            .withColumn(YEAR, F.explode(F.sequence("valid_from", "valid_to")))
            .select(
                F.format_string("%04d", YEAR).alias(YEAR), *_VERSION, "valid_to", KEY
            )
        )
        facts = star_mappings()["matricula"].project(matricula)
        keyed = broadcast_or_salted_join(
            facts, key_lookup, key_lookup.count(), SCHOOL_YEAR, "left"
        )
        columns = [*facts.columns, KEY, "valid_from", "valid_to"]
        self.facts.replace_all(keyed.fillna(UNKNOWN_SCHOOL, KEY).select(columns))

    def _load_history(self, escola: DataFrame) -> None:
        versions = school_versions(escola).withColumn("is_withdrawn", F.lit(False))
        if self.history.exists:
            existing = self.history.read()
        else:
            unknown = escola.sparkSession.range(
                UNKNOWN_SCHOOL, UNKNOWN_SCHOOL + 1, 1, 1
            ).toDF(KEY)
            existing = union_all([unknown, versions.limit(0)])
        incoming = materialize(
            versions.join(existing.select(*_VERSION, KEY), _VERSION, "left")
        )
        unmatched = existing.join(incoming, _VERSION, "left_anti").withColumns(
            {"is_withdrawn": F.col(KEY) != UNKNOWN_SCHOOL, "is_current": F.lit(False)}
        )
        keyed = incoming.withColumn(
            KEY, F.coalesce(KEY, generate_surrogate_key(self.history, incoming))
        )
        draft, last_key = write_with_last_key(
            self.history, union_all([keyed, unmatched]), KEY
        )
        self.history.publish(draft, last_key=last_key)
