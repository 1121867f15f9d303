"""Extracts for analysts: a denormalized enrolment table and a masked extract per state."""

from __future__ import annotations

import hashlib
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import (
    DEPENDENCY,
    FACT_MEASURES,
    LOCATION,
    SCHOOL,
    SCHOOL_YEAR,
    SOURCE_SCHOOL,
    STATE,
    YEAR,
)
from boletim.functions.numbers import number
from boletim.functions.text import matches
from boletim.operators.joins import salted_join
from boletim.plans import job
from boletim.schools import enrolments, select_school_year_rows, aggregate_school_years
from boletim.session import new_scratch_path
from boletim.sources.tables import read_tables
from boletim.warehouse.table import stored

SECRET_SETTING = "spark.boletim.pseudonym.secret"

# Federal, state and municipal schools. Any other or missing code is treated as private.
PUBLIC_DEPENDENCIES = ("1", "2", "3")


@job
def enrolment_star_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized table of enrolment facts with school attributes and category labels."""
    denormalized = flatten_enrolments(
        **read_tables(spark, data_dir, "matricula", "escola")
    )
    return stored(denormalized, "flat_enrolments", [YEAR])


def flatten_enrolments(matricula: DataFrame, escola: DataFrame) -> DataFrame:
    """Return one row per matching pair of fact and school rows, so totals agree with the views."""
    measure = FACT_MEASURES["matricula"]
    schools = select_school_year_rows(escola).select(
        *SCHOOL_YEAR,
        F.col("no_entidade").alias("nome_escola"),
        F.col("sg_uf").alias(STATE),
        F.col("co_municipio").alias("id_municipio"),
        DEPENDENCY.label("tp_dependencia"),
        LOCATION.label("tp_localizacao"),
    )
    facts = select_school_year_rows(matricula).select(*SCHOOL_YEAR, measure)
    return salted_join(facts, schools, SCHOOL_YEAR).select(
        *schools.columns, number(measure).cast("double").alias("quantidade_matriculas")
    )


@job
def masked_state_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one school extract per state, masking the identifiers of private schools.

    Pseudonyms are stable across runs only if `spark.boletim.pseudonym.secret` is set.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex()
    schools = mask_schools(
        **read_tables(spark, data_dir, "escola", "matricula"), secret=secret
    )
    output_path = new_scratch_path(spark, "state_extracts")
    write_state_extracts(schools, output_path)
    return (
        spark.read.schema(schools.schema).parquet(output_path).select(schools.columns)
    )


def mask_schools(escola: DataFrame, matricula: DataFrame, secret: str) -> DataFrame:
    """Return one pseudonymized row per school-year with a non-null state.

    A school's code and name are masked unless all its rows are public across all years. Otherwise
    an unmasked code in one year could be linked through the pseudonym to its masked years.
    """
    is_public = F.coalesce(
        F.col("tp_dependencia").isin(*PUBLIC_DEPENDENCIES), F.lit(False)
    )
    by_school = escola.groupBy(F.col(SOURCE_SCHOOL).alias(SCHOOL))
    return (
        aggregate_school_years(escola, sigla_uf="sg_uf", nome_escola="no_entidade")
        .filter(F.col(STATE).isNotNull())
        .join(enrolments(matricula), SCHOOL_YEAR, "left")
        .join(by_school.agg((~F.bool_and(is_public)).alias("is_masked")), SCHOOL)
        .select(
            STATE,
            YEAR,
            hmac_sha256(escola.sparkSession, F.col(SCHOOL), secret).alias("pseudonym"),
            *(
                F.when(~F.col("is_masked"), F.col(c)).alias(c)
                for c in (SCHOOL, "nome_escola")
            ),
            "is_masked",
            F.col("enrolment").cast("double"),
        )
    )


def write_state_extracts(schools: DataFrame, output_path: str) -> None:
    """Write to a new `output_path`, partitioned by state so access can be granted per directory.

    A state that is not two uppercase letters uses its hash as the partition value, so `sp`, `SP`
    and the empty string stay distinct on every file system. Rebalancing splits a large state
    across several files.
    """
    partition = F.when(matches(STATE, "[A-Z]{2}"), F.col(STATE)).otherwise(
        F.sha2(STATE, 224)
    )
    extracts = schools.withColumn("state", partition).hint("rebalance", "state")
    extracts.write.partitionBy("state").parquet(output_path)


def hmac_sha256(spark: SparkSession, message: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of `message`.

    The key is passed as data rather than as a literal to keep it out of query plans and event logs.
    """
    block_size = hashlib.sha256().block_size
    key = secret.encode()
    if len(key) > block_size:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(block_size, b"\0")
    inner_key, outer_key = (
        spark.createDataFrame(
            pa.table({"key": [bytes(b ^ pad for b in padded_key)]})
        ).scalar()
        for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)
