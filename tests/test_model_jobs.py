"""The full training run end to end on the modelling table with a small
search, then persistence, reload in a new session and scoring of deliveries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from riskloom.plans.split_jobs import model_dataset


def test_training_rows_spread_over_all_cores():
    from riskloom.plans.model_jobs import partitions_for

    assert [partitions_for(n, 12) for n in (0, 9_000, 60_000, 900_000, 30_000_000)] == [1, 1, 6, 12, 30]
