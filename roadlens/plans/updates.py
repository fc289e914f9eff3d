"""Keeping the ten analyses up to date as extract files arrive or rows are withdrawn.

Everything the analyses count adds up over crashes, because tables are only
joined within a crash.  A delivery therefore changes only the contributions of
the crashes it names: what those crashes added before is taken off the stored
counts, and what they add now is put on.  Rankings are then made from the
counts, which are small.

The state lies in one folder.  Of each row it has only a digest and what the
analyses read; units that an analysis may list are kept whole.  Each delivery
adds the rows that appeared or went away, and the new counts, to folders of its
own and is logged last; a stopped delivery counts for nothing and can be given
again.  Rows are moved between tasks once, to find which of them are new.  Only
the parts of the state with the id prefixes of the delivery's crashes are read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

from roadlens.functions import decimal_text, int_text, row_digest
from roadlens.plans import analyses
from roadlens.plans.batch import BATCH_ANALYSES, headlines, output_paths, ranked_analyses
from roadlens.schemas import LIABILITY_INSURANCE
from roadlens.sources.sinks import write_table
from roadlens.workspace import delete_folder

# What the analyses read of every row.
KEPT = {
    "units": ("crash_id", "veh_make_id", "veh_color_id", "veh_lic_state_id", "veh_body_styl_id", "contrib_factr_1_id", "contrib_factr_2_id", "tot_injry_cnt", "death_cnt"),
    "primary_person": ("crash_id", "prsn_type_id", "prsn_gndr_id", "prsn_ethnicity_id", "prsn_airbag_id", "drvr_lic_type_id", "drvr_lic_state_id", "drvr_zip", "death_cnt"),
    "charges": ("crash_id", "charge"),
    "damages": ("crash_id", "damaged_property"),
}
TABLES = tuple(KEPT)
# Lists of rows; the other analyses rank counts and drop the measures listed here from their results.
MEASURES = {"top_makes_fatal_no_airbag": "count", "top_state_non_female": "count", "top_ethnicity_by_body_style": "count"}
_PREFIX, _RUN, _CHANGED = "state_prefix", "state_run", "state_changed"
_ARRIVED, _WITHDRAWN = 1, 2
# Crashes are marked in a table of this many bits, so that it can be broadcast however many there are.
_MARKS = 1 << 26


def _casualties(units: DataFrame) -> DataFrame:
    """Casualties and units per make; units without readable numbers are counted apart, as they add nothing."""
    harmed = decimal_text("tot_injry_cnt") + decimal_text("death_cnt")
    named = units.filter(F.col("veh_make_id").isNotNull() & (F.col("veh_make_id") != "NA"))
    grouped = named.groupBy("veh_make_id", harmed.isNotNull().alias("readable"))
    return grouped.agg(F.coalesce(F.sum(harmed), F.lit(0.0)).alias("casualties"), F.count(F.lit(1)).alias("count"))


def _kept(name: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """What the state has of each row: the columns in ``KEPT``, a digest, and all of a unit that may be listed."""
    # Ten bytes tell apart the rows of one crash, of which there can be millions where crashes share a placeholder id.
    kept = {c: F.col(c) for c in KEPT[name]} | {"digest": F.substring(row_digest(*columns), 1, 10)}
    if name == "units":
        listed = analyses.is_two_wheeler() | (analyses.is_severely_damaged() & F.col("fin_resp_type_id").isin(*LIABILITY_INSURANCE))
        kept["whole"] = F.when(listed, F.struct(*columns))
        # Only factors with alcohol are counted.
        kept |= {c: F.when(analyses.mentions_alcohol(), F.col(c)) for c in ("contrib_factr_1_id", "contrib_factr_2_id")}
    return rows.select(*[value.alias(c) for c, value in kept.items()])


def _place() -> Column:
    return F.pmod(F.xxhash64("crash_id"), F.lit(_MARKS))


def _marks(rows: DataFrame) -> DataFrame:
    """The marks of the rows' crashes, 64 to a number."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (_place() % 64).cast("int"))
    return rows.select(F.shiftright(_place(), 6).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def _marked(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """All rows of marked crashes, and few others that share a mark, found without moving rows between tasks."""
    found = rows.withColumn("word", F.shiftright(_place(), 6)).join(F.broadcast(marks), "word")
    return found.filter(F.getbit("bits", (_place() % 64).cast("int")) == 1).select(*rows.columns)


def contributions(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Everything the analyses count, as rows whose ``count`` (and ``casualties``) add up over crashes."""
    units, persons, charges, damages = (tables[name] for name in TABLES)
    listed = units.filter("whole IS NOT NULL").select("whole.*")
    unit = ["veh_make_id", "veh_color_id", "veh_lic_state_id"]
    # Rows whose crash has no partner are left out before the joins move them.
    fatal, alcohol = _marks(persons.filter(int_text("death_cnt") == 1)), _marks(units.filter(analyses.mentions_alcohol()))
    speeding, fled = _marks(charges.filter(analyses.is_speeding())), _marks(charges.filter(analyses.is_hit_and_run()))
    lists = {
        "male_fatality_crashes": analyses.male_fatality_crashes(persons).withColumnRenamed("count", "listed_count"),
        "two_wheelers": analyses.two_wheelers(listed),
        "licensed_hit_and_run": analyses.licensed_hit_and_run(_marked(persons, fled), charges),
        "insured_severe_no_property_damage": analyses.insured_severe_no_property_damage(_marked(listed, _marks(damages)), damages),
    }
    return {name: rows.withColumn("count", F.lit(1).cast("long")) for name, rows in lists.items()} | {
        "top_makes_fatal_no_airbag": analyses.fatal_no_airbag_make_counts(persons, _marked(units, fatal)),
        "top_state_non_female": analyses.non_female_state_counts(persons),
        "makes_by_casualty_rank": _casualties(units),
        "top_ethnicity_by_body_style": analyses.style_ethnicity_counts(persons, units),
        "top_alcohol_zips": analyses.alcohol_zip_counts(units, _marked(persons, alcohol)),
        "plate_states": analyses.plate_state_counts(units).withColumnRenamed("n", "count"),
        "colours": analyses.colour_counts(units).withColumnRenamed("n", "count"),
        "speeding": analyses.speeding_triples(_marked(units, speeding), _marked(persons, speeding), charges, unit),
    }


def _added_up(parts: list[DataFrame]) -> DataFrame:
    rows = reduce(DataFrame.unionByName, parts)
    sums = [c for c in ("count", "casualties") if c in rows.columns]
    keys = [c for c in rows.columns if c not in sums]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).filter(F.col("count") != 0).select(*rows.columns)


class BatchResults:
    """The ten analyses over all rows delivered so far and not withdrawn."""

    def __init__(self, spark: SparkSession, folder: str, prefix_length: int = 3, concurrent_writes: int = 4):
        self.spark, self.folder, self.prefix_length = spark, folder.rstrip("/"), prefix_length
        self.concurrent_writes = concurrent_writes

    def _runs(self) -> list[str]:
        """The finished deliveries, oldest first."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/log")
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        done = [n for n in names if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/log/{n}/_SUCCESS"))]
        return sorted(done)

    def _read(self, kind: str, runs: list[str], schema: StructType | None = None) -> DataFrame:
        """Stored parts with the delivery of each row; ``schema`` is needed where all may be without rows."""
        paths = [f"{self.folder}/{kind}/{_RUN}={run}" for run in runs]
        reader = self.spark.read.option("basePath", f"{self.folder}/{kind}")
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def _schemas(self, runs: list[str], arrived: Mapping[str, DataFrame]) -> dict[str, StructType]:
        """Each table's columns, as first delivered."""
        if runs:
            stored = self.spark.read.parquet(f"{self.folder}/log/{runs[0]}").first()["columns"]
            return {name: StructType.fromJson(json.loads(text)) for name, text in stored.items()}
        if missing := [name for name in TABLES if name not in arrived]:
            raise ValueError(f"the first delivery must have all tables, if without rows; it lacks {', '.join(missing)}")
        return {name: arrived[name].schema for name in TABLES}

    def _prefix(self) -> Column:
        # A letter in front keeps the partition value text when Spark infers partition types.
        return F.concat(F.lit("c"), F.substring(F.coalesce("crash_id", F.lit("")), 1, self.prefix_length))

    def _stored(self, name: str, runs: list[str], columns: StructType) -> DataFrame:
        """Rows of these deliveries' crashes, and whether they were there before (``was``) and after (``now``)."""
        fields = [columns[c] for c in KEPT[name]] + [StructField("digest", BinaryType())]
        fields += [StructField("whole", columns)] if name == "units" else []
        fields += [StructField("was", LongType()), StructField("now", LongType())]
        parts = [StructField(_RUN, StringType()), StructField(_CHANGED, BooleanType()), StructField(_PREFIX, StringType())]
        return self._read(f"rows/{name}", runs, StructType(fields + parts))

    def _with_crashes(self, given: list[DataFrame], own: str) -> Callable[[DataFrame], DataFrame]:
        """A filter for stored rows that keeps those of all crashes in ``given``.

        The few others that it keeps are counted anew as well, which changes nothing.
        """
        crashes = reduce(DataFrame.union, [df.select("crash_id") for df in given])
        prefixes = [r[0] for r in crashes.select(self._prefix()).distinct().collect()]
        _marks(crashes).write.parquet(f"{self.folder}/crashes/{own}")
        marks = self.spark.read.parquet(f"{self.folder}/crashes/{own}")
        return lambda rows: _marked(rows.filter(F.col(_PREFIX).isin(prefixes)), marks)

    def _each(self, work: Callable[[str], None], names) -> None:
        with ThreadPoolExecutor(max_workers=self.concurrent_writes) as pool:
            list(pool.map(work, names))

    def apply(self, arrived: Mapping[str, DataFrame], withdrawn: Mapping[str, DataFrame] | None = None) -> None:
        """Take in one delivery: rows to add, and rows to take back however often they were delivered.

        Both map table names to rows; tables without any can be left out, except the first time.
        Repeated rows count once, with NULLs equal.
        """
        runs, withdrawn = self._runs(), withdrawn or {}
        schemas = self._schemas(runs, arrived)
        run = f"{len(runs):08}-{uuid.uuid4().hex[:8]}"
        own = f"{_RUN}={run}"
        if runs:
            with_crashes = self._with_crashes([*arrived.values(), *withdrawn.values()], own)

        def write_rows(name: str) -> None:
            sides = [(side[name], mark) for side, mark in ((arrived, _ARRIVED), (withdrawn, _WITHDRAWN)) if name in side]
            parts = [_kept(name, df, schemas[name].names).withColumns({"was": F.lit(0), "given": F.lit(mark)}) for df, mark in sides]
            if runs:
                # A row is there if it appeared once more than it went away.
                changes = with_crashes(self._stored(name, runs, schemas[name]).filter(_CHANGED))
                changes = changes.withColumns({"was": F.col("now") - F.col("was"), "given": F.lit(0)})
                parts.append(changes.drop("now", _RUN, _CHANGED, _PREFIX))
            # Equal rows meet in one task, and the state is written in the order of crashes without moving rows again.
            rows = reduce(DataFrame.unionByName, parts).repartitionByRange("crash_id", "digest")
            rows = rows.groupBy(*[c for c in rows.columns if c not in ("was", "given")]).agg(F.sum("was").alias("was"), F.max("given").alias("given"))
            now = F.when(F.col("given") == 0, F.col("was")).otherwise((F.col("given") == _ARRIVED).cast("long"))
            rows = rows.withColumn("now", now).drop("given").filter("was = 1 OR now = 1")
            rows = rows.withColumns({_CHANGED: F.col("was") != F.col("now"), _PREFIX: self._prefix()})
            rows.write.partitionBy(_CHANGED, _PREFIX).option("compression", "zstd").parquet(f"{self.folder}/rows/{name}/{own}")

        self._each(write_rows, TABLES)
        stored = {name: self._stored(name, [run], schemas[name]) for name in TABLES}
        now = contributions({name: rows.filter("now = 1") for name, rows in stored.items()})
        then = contributions({name: rows.filter("was = 1") for name, rows in stored.items()}) if runs else {}

        def write_counts(name: str) -> None:
            parts = [now[name]]
            if runs:
                lost = {c: -F.col(c) for c in ("count", "casualties") if c in now[name].columns}
                parts += [then[name].withColumns(lost), self._read(f"counts/{name}", runs[-1:]).drop(_RUN)]
            _added_up(parts).write.parquet(f"{self.folder}/counts/{name}/{own}")

        self._each(write_counts, now)
        # Rows that stayed as they were are in earlier deliveries' folders already.
        for name in TABLES:
            delete_folder(self.spark, f"{self.folder}/rows/{name}/{own}/{_CHANGED}=false")
        tables = {name: schema.json() for name, schema in schemas.items()}
        self.spark.createDataFrame([(tables,)], "columns map<string,string>").coalesce(1).write.parquet(f"{self.folder}/log/{run}")

    def ranked(self) -> dict[str, DataFrame]:
        """All results after the last delivery, with the measures they are ranked by."""
        runs = self._runs()
        if not runs:
            raise ValueError(f"nothing has been delivered to {self.folder} yet")
        counts = {name: self._read(f"counts/{name}", runs[-1:]).drop(_RUN) for name in (*BATCH_ANALYSES[:-1], "plate_states", "colours", "speeding")}
        for name in ("male_fatality_crashes", "two_wheelers", "licensed_hit_and_run", "insured_severe_no_property_damage"):
            counts[name] = counts[name].drop("count").withColumnRenamed("listed_count", "count")
        summed = F.sum(F.when(F.col("readable"), F.col("casualties"))).alias("tot_casualties")
        counts["makes_by_casualty_rank"] = counts["makes_by_casualty_rank"].groupBy("veh_make_id").agg(summed)
        plates, colours = (counts.pop(c).withColumnRenamed("count", "n") for c in ("plate_states", "colours"))
        listed = analyses.in_top_lists(counts.pop("speeding"), plates, colours, 25, 10)
        counts["top_speeding_makes"] = listed.groupBy("veh_make_id").agg(F.sum("count").alias("count"))
        return ranked_analyses(counts)

    def write_results(self, output: str, fmt: str = "csv") -> None:
        """Replace each analysis's folder under ``output`` with its full result, as the batch run writes it."""
        ranked, paths = self.ranked(), output_paths(output)
        self._each(lambda name: write_table(ranked[name].drop(MEASURES.get(name, "")), paths[name], fmt), BATCH_ANALYSES)

    def headlines(self) -> DataFrame:
        """The headline of each analysis after the last delivery."""
        return headlines(self.ranked())
