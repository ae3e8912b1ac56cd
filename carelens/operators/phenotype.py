"""Rule-based type-2 diabetes phenotyping: case, control or unknown per patient.

Criteria are data: a small table of code sets (diagnosis codes, drug names, lab
names with comparator and threshold). They are read once into literal
predicates (``IN`` sets and prefix tests) that Catalyst folds into the scan-side
projection, so the three record tables are unioned and reduced by a single
conditional aggregate per patient, with no joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import trimmed_lower

CODE_SETS = ("t1dm_dx", "t2dm_dx", "dm_related_dx", "t1dm_med", "t2dm_med", "abnormal_lab")


@dataclass
class CodeSet:
    exact: set[str] = field(default_factory=set)
    prefixes: set[str] = field(default_factory=set)

    def matches(self, col: Column) -> Column:
        cond = col.isin(sorted(self.exact)) if self.exact else F.lit(False)
        for p in sorted(self.prefixes):
            cond = cond | col.startswith(p)
        return cond


@dataclass
class Criteria:
    sets: dict[str, CodeSet]
    lab_rules: list[tuple[str, str, float]]

    def abnormal(self, name: Column, value: Column) -> Column:
        cond = F.lit(False)
        for rule_name, comparator, threshold in self.lab_rules:
            cmp = value >= F.lit(threshold) if comparator == ">=" else value > F.lit(threshold)
            cond = cond | ((name == F.lit(rule_name)) & cmp)
        return cond


def read_criteria(criteria: DataFrame) -> Criteria:
    """Collect the rule table, a fixed configuration table, into predicates."""
    sets = {s: CodeSet() for s in CODE_SETS}
    rules = []
    for r in criteria.select("code_set", "code", "comparator", "threshold").collect():
        code_set = (r["code_set"] or "").strip().lower()
        code = (r["code"] or "").strip().lower()
        if code_set == "abnormal_lab":
            if r["comparator"] in (">=", ">") and r["threshold"] is not None:
                rules.append((code, r["comparator"], float(r["threshold"])))
            continue
        target = sets.setdefault(code_set, CodeSet())
        if code.endswith("*"):
            target.prefixes.add(code[:-1])
        else:
            target.exact.add(code)
    return Criteria(sets, sorted(set(rules)))


def unified_records(diagnoses: DataFrame, labs: DataFrame, medications: DataFrame) -> DataFrame:
    """One long table (patient_id, source, key, ts, value) with trimmed patient ids and
    trimmed, lower-cased codes, drug names and lab names."""
    pid = F.trim(F.col("patient_id")).alias("patient_id")
    dx = diagnoses.select(pid, F.lit("dx").alias("source"), trimmed_lower("code").alias("key"),
                          F.col("ts"), F.lit(None).cast("double").alias("value"))
    lab = labs.select(pid, F.lit("lab").alias("source"), trimmed_lower("name").alias("key"),
                      F.col("ts"), F.col("value"))
    med = medications.select(pid, F.lit("med").alias("source"), trimmed_lower("drug").alias("key"),
                             F.col("ts"), F.lit(None).cast("double").alias("value"))
    return dx.unionByName(lab).unionByName(med)


def patient_universe(diagnoses: DataFrame, labs: DataFrame, medications: DataFrame) -> DataFrame:
    return unified_records(diagnoses, labs, medications).select("patient_id").distinct()


def criteria_flags(diagnoses: DataFrame, labs: DataFrame, medications: DataFrame,
                   criteria: Criteria) -> DataFrame:
    """Per patient: which code sets occur, first drug instants, glucose testing and abnormal labs."""
    rec = unified_records(diagnoses, labs, medications)
    src, key, ts = F.col("source"), F.col("key"), F.col("ts")
    s = criteria.sets

    def any_of(cond: Column, name: str) -> Column:
        return F.coalesce(F.bool_or(cond), F.lit(False)).alias(name)

    t1m = (src == "med") & s["t1dm_med"].matches(key)
    t2m = (src == "med") & s["t2dm_med"].matches(key)
    return rec.groupBy("patient_id").agg(
        any_of((src == "dx") & s["t1dm_dx"].matches(key), "t1_dx"),
        any_of((src == "dx") & s["t2dm_dx"].matches(key), "t2_dx"),
        any_of((src == "dx") & s["dm_related_dx"].matches(key), "related_dx"),
        any_of(t1m, "t1_med"),
        any_of(t2m, "t2_med"),
        F.min(F.when(t1m, ts)).alias("first_t1_med"),
        F.min(F.when(t2m, ts)).alias("first_t2_med"),
        any_of((src == "lab") & key.contains("glucose"), "glucose_lab"),
        any_of((src == "lab") & criteria.abnormal(key, F.col("value")), "abnormal_lab"),
    )


def case_path() -> Column:
    """1, 2 or 3 for the rule path that makes a patient a case, null otherwise."""
    base = ~F.col("t1_dx") & F.col("t2_dx")
    return (F.when(base & ~F.col("t1_med"), F.lit(1))
            .when(base & F.col("t1_med") & ~F.col("t2_med"), F.lit(2))
            .when(base & F.col("t1_med") & F.col("t2_med")
                  & (F.col("first_t2_med") < F.col("first_t1_med")), F.lit(3)))


def control() -> Column:
    return F.col("glucose_lab") & ~F.col("abnormal_lab") & ~F.col("related_dx")


def abnormal_lab_patients(labs: DataFrame, criteria: Criteria) -> DataFrame:
    return (labs.where(criteria.abnormal(trimmed_lower("name"), F.col("value")))
            .select(F.trim("patient_id").alias("patient_id")).distinct())


def phenotype_labels(flags: DataFrame) -> DataFrame:
    """1 case, 2 control, 3 unknown, once per patient."""
    return flags.select("patient_id",
                        F.when(case_path().isNotNull(), F.lit(1)).when(control(), F.lit(2))
                        .otherwise(F.lit(3)).cast("int").alias("phenotype"))


def survival(records: DataFrame, labels: DataFrame, dead: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per phenotype: one row per day on which a patient of it died.

    A patient is followed from the first record's day to death, or to the last record's day if alive. Only the
    day counts, bounded by the years covered, are put in order.
    """
    day = F.to_date("ts")
    seen = records.where(F.col("ts").isNotNull()).groupBy("patient_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    deaths = dead.select(F.col("patient_id").alias("id"), "death_date")
    spans = (labels.join(seen, "patient_id").withColumn("id", F.col("patient_id").try_cast("long")).join(deaths, "id", "left")
             .select("phenotype", F.datediff(F.coalesce("death_date", "last"), "first").alias("day"), F.col("death_date").isNotNull().alias("died")))
    left = spans.where("day >= 0").groupBy("phenotype", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("died").alias("deaths"))
    later = Window.partitionBy("phenotype").orderBy(F.desc("day"))
    so_far = Window.partitionBy("phenotype").orderBy("day")
    steps = left.withColumn("at_risk", F.sum("n").over(later)).where("deaths > 0")
    # Only the last step can leave nobody.
    kept = F.exp(F.sum(F.log(F.when(F.col("deaths") < F.col("at_risk"), 1 - F.col("deaths") / F.col("at_risk")))).over(so_far))
    return steps.select("phenotype", "day", "at_risk", "deaths",
                        F.when(F.col("deaths") == F.col("at_risk"), 0.0).otherwise(kept).alias("survival"))


# Reference SQL (DuckDB) over views named after the tables.
def _records_sql() -> str:
    from carelens.sources.clinical import instant_sql, number_sql
    return f"""
crit AS (SELECT lower(trim(code_set)) AS code_set, lower(trim(code)) AS code, comparator, threshold FROM criteria),
dx AS (SELECT trim(e.member_id) AS patient_id, lower(trim(d.code)) AS key, {instant_sql('e.encounter_time')} AS ts
       FROM encounter_dx d JOIN encounters e ON d.encounter_id = e.encounter_id),
lab AS (SELECT * FROM (SELECT trim(member_id) AS patient_id, lower(trim(result_name)) AS key,
               {number_sql('numeric_result')} AS value FROM lab_results) WHERE value IS NOT NULL AND isfinite(value)),
med AS (SELECT trim(member_id) AS patient_id, lower(trim(drug_name)) AS key, {instant_sql('order_date')} AS ts
        FROM medication_orders),
uni AS (SELECT patient_id FROM dx UNION SELECT patient_id FROM lab UNION SELECT patient_id FROM med),
dxm AS (SELECT DISTINCT dx.patient_id, c.code_set FROM dx JOIN crit c
        ON c.code_set IN ('t1dm_dx', 't2dm_dx', 'dm_related_dx')
        AND (dx.key = c.code OR (suffix(c.code, '*') AND starts_with(dx.key, rtrim(c.code, '*'))))),
medm AS (SELECT med.patient_id, c.code_set, min(med.ts) AS first_ts FROM med JOIN crit c
         ON c.code_set IN ('t1dm_med', 't2dm_med') AND med.key = c.code GROUP BY ALL),
abn AS (SELECT DISTINCT lab.patient_id FROM lab JOIN crit c ON c.code_set = 'abnormal_lab' AND lab.key = c.code
        AND ((c.comparator = '>=' AND lab.value >= c.threshold) OR (c.comparator = '>' AND lab.value > c.threshold))),
glu AS (SELECT DISTINCT patient_id FROM lab WHERE contains(key, 'glucose')),
flags AS (
  SELECT u.patient_id,
    EXISTS (SELECT 1 FROM dxm WHERE dxm.patient_id = u.patient_id AND code_set = 't1dm_dx') AS t1_dx,
    EXISTS (SELECT 1 FROM dxm WHERE dxm.patient_id = u.patient_id AND code_set = 't2dm_dx') AS t2_dx,
    EXISTS (SELECT 1 FROM dxm WHERE dxm.patient_id = u.patient_id AND code_set = 'dm_related_dx') AS related_dx,
    EXISTS (SELECT 1 FROM medm WHERE medm.patient_id = u.patient_id AND code_set = 't1dm_med') AS t1_med,
    EXISTS (SELECT 1 FROM medm WHERE medm.patient_id = u.patient_id AND code_set = 't2dm_med') AS t2_med,
    (SELECT first_ts FROM medm WHERE medm.patient_id = u.patient_id AND code_set = 't1dm_med') AS first_t1_med,
    (SELECT first_ts FROM medm WHERE medm.patient_id = u.patient_id AND code_set = 't2dm_med') AS first_t2_med,
    u.patient_id IN (SELECT patient_id FROM glu) AS glucose_lab,
    u.patient_id IN (SELECT patient_id FROM abn) AS abnormal_lab
  FROM uni u),
paths AS (
  SELECT *, CASE WHEN NOT t1_dx AND t2_dx AND NOT t1_med THEN 1
                 WHEN NOT t1_dx AND t2_dx AND t1_med AND NOT t2_med THEN 2
                 WHEN NOT t1_dx AND t2_dx AND t1_med AND t2_med AND first_t2_med < first_t1_med THEN 3 END AS path,
            glucose_lab AND NOT abnormal_lab AND NOT related_dx AS is_control
  FROM flags)"""


PHENOTYPE_SQL = f"""WITH {_records_sql()}
SELECT patient_id, (CASE WHEN path IS NOT NULL THEN 1 WHEN is_control THEN 2 ELSE 3 END)::INTEGER AS phenotype
FROM paths"""

CRITERIA_FLAGS_SQL = f"""WITH {_records_sql()}
SELECT patient_id, t1_dx, t2_dx, related_dx, t1_med, t2_med, first_t1_med, first_t2_med, glucose_lab,
       abnormal_lab FROM flags"""

CASE_PATHS_SQL = f"""WITH {_records_sql()}
SELECT patient_id, path::INTEGER AS path FROM paths WHERE path IS NOT NULL"""

CONTROLS_SQL = f"""WITH {_records_sql()}
SELECT patient_id FROM paths WHERE is_control"""

UNIVERSE_SQL = f"""WITH {_records_sql()}
SELECT patient_id FROM uni"""

ABNORMAL_LABS_SQL = f"""WITH {_records_sql()}
SELECT patient_id FROM abn"""
