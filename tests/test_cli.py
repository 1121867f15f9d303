"""CLI tests using synthetic archives and landing files on the local filesystem."""

import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

import boletim
from boletim.cli import main
from boletim.plans import all_jobs
from tests.support.crashes import crash_on_publish
from tests.support.files import csv_bytes, read_files, write_files, zip_bytes
from tests.support.rows import assert_same_rows

KEY_HEADER = "NU_ANO_CENSO;CO_ENTIDADE"


def delivery(year, students):
    return {
        "escola": csv_bytes(f"{KEY_HEADER};SG_UF", f"{year};1;SP"),
        "turma": csv_bytes(f"{KEY_HEADER};QT_TUR_BAS", f"{year};1;2"),
        "matricula": csv_bytes(f"{KEY_HEADER};QT_MAT_BAS", f"{year};1;{students}"),
    }


class CliEnvironment:
    """Isolated raw, landing and warehouse directories for running CLI commands."""

    def __init__(self, spark, root):
        self.spark = spark
        self.prefix = f"site_{uuid.uuid4().hex}_"
        self.raw, self.landing, self.root = (
            str(root / name) for name in ("raw", "landing", "dw")
        )

    def fetch(self, year, students, at):
        members = [
            (f"dados/Tabela_{t}_{year}.csv", c)
            for t, c in delivery(year, students).items()
        ]
        write_files(self.raw, {f"census/{year}.zip": zip_bytes(members)})
        os.utime(f"{self.raw}/census/{year}.zip", (at, at))

    def land(self, year, files, epoch=1):
        write_files(
            self.landing,
            {f"census/{t}/{year}/{t}_{epoch}.csv": c for t, c in files.items()},
        )

    def command(self, name, *args):
        location_args = ["--warehouse", self.root, "--prefix", self.prefix]
        if name in ("run", "backfill", "sync"):
            location_args += ["--landing", self.landing]
        return main([name, *location_args, *args], self.spark)

    def ratios(self):
        ratios_df = self.spark.table(
            f"{self.prefix}analytics.view_razao_alunos_por_turma"
        )
        return dict(ratios_df.select("ano_censo", "razao_alunos_por_turma").collect())

    def staged(self, table, *columns):
        return self.spark.table(f"{self.prefix}staging.{table}").select(*columns)


@pytest.fixture
def site(spark, tmp_path):
    return CliEnvironment(spark, tmp_path)


def test_run_reloads_selected_years_and_resets_only_with_data(site, capsys):
    site.fetch(2024, 40, at=100)
    site.fetch(2025, 50, at=100)
    assert site.command("run", "--raw", site.raw) == 0
    assert site.ratios() == {"2024": 20, "2025": 25}

    site.fetch(2025, 60, at=200)
    assert site.command("run", "--raw", site.raw, "--years", "2025") == 0
    assert site.command("run", "--raw", site.raw, "--years", "1990", "--reset") == 1
    assert site.ratios() == {"2024": 20, "2025": 30}

    files_before = read_files(site.landing)
    assert site.command("run", "--years", "2024", "--reset") == 0
    assert site.ratios() == {"2024": 20} and read_files(site.landing) == files_before

    assert site.command("purge", "turma", "2024") == 0
    assert site.staged("turma", "*").isEmpty()
    query = f"SELECT * FROM {site.prefix}analytics.view_turmas_por_escola_uf"
    assert site.command("sql", query) == 0
    assert "|2024" in capsys.readouterr().out

    assert site.command("model", "--years", "2024") == 0
    assert site.ratios() == {}
    assert site.command("retired") == 0
    assert "/dim_turma.table/" in capsys.readouterr().out


def test_reset_requires_valid_file_and_run_logs_load_counts(site, caplog):
    site.land(2025, delivery(2025, 50))
    assert site.command("run") == 0
    assert "Loaded matricula: 1 files, 1 rows" in caplog.messages

    new_column_files = dict.fromkeys(
        delivery(2025, 50), csv_bytes(f"{KEY_HEADER};NEW", "2025;1;x")
    )
    site.land(2025, new_column_files | {"gestor": csv_bytes(KEY_HEADER)}, epoch=2)
    assert site.command("run", "--reset", "--fixed-columns") == 1
    site.land(2024, delivery(1999, 50))
    assert site.command("run", "--reset", "--years", "2024", "2025") == 1
    assert site.ratios() == {"2025": 25}


@pytest.mark.parametrize("command", ["run", "backfill", "sync"])
def test_schema_evolution_adds_new_columns(site, command):
    extra_columns = ";".join(f"IN_{i}" for i in range(300))
    site.land(2024, {"turma": csv_bytes(KEY_HEADER, "2024;1")})
    assert site.command(command) == 0
    site.land(2023, {"turma": csv_bytes("NU_ANO_CENSO;COD_ESCOLA", "2023;1")})
    site.land(
        2025,
        {
            "turma": csv_bytes(
                f"{KEY_HEADER};{extra_columns}", f"2025;1;{extra_columns}"
            )
        },
    )
    assert site.command(command) == 0
    staged_df = site.staged("turma", "nu_ano_censo", "in_299")
    assert_same_rows(staged_df, [("2024", None), ("2025", "IN_299")])


def test_backfill_reruns_only_failed_step_and_changed_years(site, caplog):
    def pop_logged_steps():
        steps = [
            msg for msg in caplog.messages if msg.startswith(("Staged", "Modelled"))
        ]
        caplog.clear()
        return steps

    site.land(2024, delivery(2024, 40))
    site.land(2025, delivery(2025, 50))
    with crash_on_publish("fato_matricula"):
        assert site.command("backfill") == 1
    assert pop_logged_steps() == ["Staged [2024]"]
    assert site.command("backfill") == 0
    assert pop_logged_steps() == ["Modelled [2024]", "Staged [2025]", "Modelled [2025]"]
    assert site.ratios() == {"2024": 20, "2025": 25}

    site.land(2025, delivery(2025, 60), epoch=2)
    assert site.command("backfill") == 0
    assert pop_logged_steps() == ["Staged [2025]", "Modelled [2025]"]
    assert site.ratios() == {"2024": 20, "2025": 30}


def test_sync_resumes_after_crashes_and_ignores_stale_and_invalid_snapshots(site):
    site.fetch(2025, 50, at=100)
    for table in ("rejected_archives", "matricula"):
        with crash_on_publish(table):
            assert site.command("sync", "--raw", site.raw) == 1
    site.land(2025, delivery(2025, 10), epoch=99)
    site.land(2025, delivery(2024, 10), epoch=101)
    assert site.command("sync", "--raw", site.raw) == 0
    assert_same_rows(
        site.staged("matricula", "nu_ano_censo", "qt_mat_bas"), [("2025", "50")]
    )


def test_run_fails_when_landing_zone_is_missing(site):
    assert site.command("run") == 1


def test_job_writes_only_to_new_output_directory(spark, given_tables, tmp_path):
    args = ["--data", str(given_tables / "sf0.001"), "--output", str(tmp_path / "out")]
    assert main(["job", "schools_ranked", *args], spark) == 0
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
    assert main(["job", "schools_ranked", *args], spark) == 1
    assert main(["job", "no_such_job", *args], spark) == 1


def test_list_prints_all_jobs():
    output = subprocess.check_output(
        [sys.executable, "-m", "boletim", "list"],
        cwd=Path(boletim.__file__).parents[1],
        text=True,
    )
    assert [line.split()[0] for line in output.splitlines()] == list(all_jobs())
