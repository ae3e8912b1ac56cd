"""Clinical feature and clustering jobs: do unsupervised groups recover the phenotype labels?"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import clinical_features as cf
from carelens.operators import clustering as cl
from carelens.operators import models as md
from carelens.operators import phenotype as ph
from carelens.plans.common import run_concurrently
from carelens.session import scratch_dir
from carelens.sources import clinical
from carelens.sources.tables import read_table

PCA_COMPONENTS = 10
SWEEP_KS = (2, 3, 5, 10, 15)


def _records(spark: SparkSession, data_dir: str):
    return clinical.clinical_records(spark, data_dir)


def diagnosis_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis records per patient and exact code, as a double."""
    dx, _, _ = _records(spark, data_dir)
    return cf.diagnosis_features(dx)


def medication_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medication orders per patient and lower-cased drug name."""
    _, _, meds = _records(spark, data_dir)
    return cf.medication_features(meds)


def lab_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each patient's valid lab values per lower-cased test name."""
    _, labs, _ = _records(spark, data_dir)
    return cf.lab_features(labs)


def clinical_feature_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis counts, medication counts and lab means stacked as (patient_id, kind, name, value)."""
    return cf.feature_tuples(*_records(spark, data_dir))


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tuples restricted to records whose name appears in any criteria code set."""
    crit = ph.read_criteria(read_table(spark, data_dir, "criteria"))
    dx, labs, meds = _records(spark, data_dir)
    return cf.candidate_tuples(dx, labs, meds, crit)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense z-scores of every clinical feature for every featured patient (absent = 0)."""
    tuples = cf.feature_tuples(*_records(spark, data_dir))
    return cf.standardize(tuples, cf.feature_index(tuples))


def projected(spark: SparkSession, tuples: DataFrame, out: str, name: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Write (patient_id, projection) on the top-k principal components of the standardised features."""
    index = cf.feature_index(tuples)
    index.write.mode("overwrite").parquet(f"{out}/{name}_index")
    index = spark.read.parquet(f"{out}/{name}_index")
    width = index.count()
    cf.feature_vectors(tuples, index).write.mode("overwrite").parquet(f"{out}/{name}_vectors")
    vectors = spark.read.parquet(f"{out}/{name}_vectors")
    comps, mean, sd = md.pca_components(vectors, width, k)
    md.project(vectors, comps, mean, sd).write.mode("overwrite").parquet(f"{out}/{name}_projection")
    return spark.read.parquet(f"{out}/{name}_projection")


def pca_projection(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Standardised clinical features projected on their top principal components."""
    tuples = cf.feature_tuples(*_records(spark, data_dir))
    return projected(spark, tuples, scratch_dir(spark, "pca"), "all", k)


def kmeans_assignments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """k-means cluster of each patient on the projected clinical features."""
    return cl.kmeans_assign(pca_projection(spark, data_dir), k)


def gmm_assignments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Most likely Gaussian-mixture component of each patient on the projected features."""
    return cl.gmm_assign(pca_projection(spark, data_dir), k)


def random_centres(k: int, dim: int, seed: int = cl.SEED) -> np.ndarray:
    """Seeded standard-normal starting centres for streaming k-means."""
    return np.random.default_rng(seed).standard_normal((k, dim))


def _normalised(records: DataFrame) -> DataFrame:
    """Records with trimmed patient ids and trimmed, lower-case names, so that each feature has one spelling."""
    name = next(c for c in ("code", "name", "drug") if c in records.columns)
    return records.withColumns({"patient_id": F.trim("patient_id"), name: F.lower(F.trim(name))})


def phenotype_cluster_evaluation(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = SWEEP_KS) -> DataFrame:
    """Purity of k-means, Gaussian-mixture and one-update streaming k-means clusters against the
    phenotype labels, on all clinical features and on criteria-listed candidate features."""
    out = scratch_dir(spark, "cluster-evaluation")
    crit = ph.read_criteria(read_table(spark, data_dir, "criteria"))
    dx, labs, meds = (_normalised(t) for t in _records(spark, data_dir))
    labels = ph.phenotype_labels(ph.criteria_flags(dx, labs, meds, crit))
    labels.write.mode("overwrite").parquet(f"{out}/phenotypes")
    labels = spark.read.parquet(f"{out}/phenotypes").select("patient_id", F.col("phenotype").alias("class"))
    sets = {"all": cf.feature_tuples(dx, labs, meds), "candidate": cf.candidate_tuples(dx, labs, meds, crit)}
    points = run_concurrently([
        (lambda name=name, tuples=tuples: projected(spark, tuples, out, name))
        for name, tuples in sets.items()])
    points = dict(zip(sets, points))

    def fitted(set_name, algo, fit, k):
        def run():
            a = fit(points[set_name], k).join(labels, "patient_id")
            return (set_name, algo, k, cl.purity(a).first()["purity"])
        return run

    def streamed(set_name):
        def run():
            pts = points[set_name]
            first = pts.first()
            dim = len(first["projection"]) if first else 0
            centres = random_centres(3, dim)
            sums, counts = cl.centre_sums(pts, centres)
            centres, _ = cl.streaming_update(centres, np.full(3, 0.5), sums, counts, 1.0)
            a = cl.assign(pts, centres).join(labels, "patient_id")
            return (set_name, "streaming_kmeans", 3, cl.purity(a).first()["purity"])
        return run

    tasks = []
    for set_name in sets:
        for algo, fit in (("kmeans", cl.kmeans_assign), ("gmm", cl.gmm_assign)):
            tasks += [fitted(set_name, algo, fit, k) for k in ks]
        tasks.append(streamed(set_name))
    rows = run_concurrently(tasks, max_workers=6)
    return spark.createDataFrame(rows, "feature_set string, algorithm string, k int, purity double")
