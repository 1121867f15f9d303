import hmac

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boletim.plans.analysis import extracts
from boletim.sources.tables import read_tables
from tests.support.facts import enrolments, greatest, school_years
from tests.support.rows import assert_same_rows, read_table_rows

# Dummy secret used only in tests.
SECRET = "not a real secret"


def pseudonym(code, secret=SECRET):
    return hmac.new(secret.encode(), code.encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9])
def test_pseudonyms_are_standard_hmacs(spark, secret):
    hmac_df = spark.range(1).select(extracts.hmac_sha256(spark, F.lit("São 1"), secret))
    assert hmac_df.first()[0] == pseudonym("São 1", secret)


def test_query_plans_do_not_expose_secret(spark, awkward_dir, capsys):
    tables = read_tables(spark, awkward_dir, "escola", "matricula")
    for mode in ("extended", "formatted"):
        extracts.mask_schools(**tables, secret=SECRET).explain(mode)
    plans = capsys.readouterr().out.lower()
    hex_keys = [
        bytes(byte ^ pad for byte in SECRET.encode()).hex() for pad in (0, 0x36, 0x5C)
    ]
    assert "sha2" in plans and not any(key in plans for key in [SECRET, *hex_keys])


def test_masks_schools_unless_all_records_are_public(spark, settings, data_dir):
    expected, public_types = [], ("1", "2", "3")
    escola = read_table_rows(data_dir, "escola")
    masked_codes = {
        row["co_entidade"]
        for row in escola
        if row["tp_dependencia"] not in public_types
    }
    for (year, code), rows in school_years(data_dir).items():
        if (state := greatest(rows, "sg_uf")) is not None:
            is_masked = code in masked_codes
            identifiers = (
                (None, None) if is_masked else (code, greatest(rows, "no_entidade"))
            )
            enrolment = enrolments(data_dir).get((year, code))
            expected.append(
                (state, year, pseudonym(code), *identifiers, is_masked, enrolment)
            )
    with settings({extracts.SECRET_SETTING: SECRET}):
        assert_same_rows(extracts.masked_state_extracts(spark, data_dir), expected)


def test_extracts_are_partitioned_by_state(spark, awkward_dir, tmp_path):
    schools_df = extracts.mask_schools(
        **read_tables(spark, awkward_dir, "escola", "matricula"), secret=SECRET
    )
    extracts.write_state_extracts(schools_df, str(tmp_path / "extracts"))
    partition_dirs = (tmp_path / "extracts").glob("state=*")
    states = [
        pq.read_table(path)["sigla_uf"].unique().to_pylist() for path in partition_dirs
    ]
    assert sorted(states) == [[""], ["RJ"], ["SP"], ["SP "], ["a/b"], ["sp"]]
