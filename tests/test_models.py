"""Learned fill-ins beat their simple baselines on held-out adverts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vacancyscope.plans import advert_jobs, listing_jobs


def test_role_classifier_beats_majority(spark, data_root):
    report = advert_jobs.role_model(spark, os.path.join(data_root, "sf0.1"))
    assert report.n_held_out > 100
    assert report.held_out_accuracy >= report.baseline_accuracy + 0.05
    roles = {r.predicted_role for r in report.predictions.collect()}
    assert roles and None not in roles


def test_salary_regressor_beats_yearly_median(spark, data_root):
    report = advert_jobs.salary_model(spark, os.path.join(data_root, "sf0.1"))
    assert report.held_out_median_relative_error <= 0.15
    assert report.held_out_median_relative_error < report.baseline_median_relative_error
    assert report.predictions.where(F.col("predicted_salary") <= 0).count() == 0


def test_title_clusters_cover_every_title(spark, small):
    clusters = listing_jobs.title_clusters(spark, small)
    rows = clusters.collect()
    assert len({r.title for r in rows}) == len(rows)
    per_cluster = {}
    for r in rows:
        per_cluster[r.cluster] = per_cluster.get(r.cluster, 0) + r.n_adverts
    assert all(r.cluster_adverts == per_cluster[r.cluster] for r in rows)
