"""Tests for the training job, the model artifact and scoring."""

import json
import math
import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from hearthmark.cli import main
from hearthmark.plans import scoring
from hearthmark.plans.releases import model_card
from hearthmark.sources.outputs import Snapshot
from hearthmark.streaming.hot_swap import champion_hot_swap_scoring
from hearthmark.streaming.serving import serve_request_stream
from tests.compare import rows

FUTURE_TIMESTAMP = datetime(2200, 1, 1)


def test_failed_quality_gate_skips_holdout_evaluation_and_export(spark, small, out):
    assert (
        main(
            [
                "train-gate-register",
                small,
                "--out",
                out,
                "--trees",
                "1",
                "--max-depth",
                "1",
            ]
        )
        == 1
    )
    result = Snapshot(spark, f"{out}/results/train_gate_register").read().first()
    assert (
        result.status == "gate_failed"
        and result.cv_rmse_log > 0.15
        and result[7:] == (None,) * 4
    )
    assert {path.name for path in Path(out).iterdir()} == {"results", "tracking"}
