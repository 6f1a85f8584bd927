"""End-to-end training workflow with idempotent prepare, train, gate and register steps."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.models.project import Project
from featurelab.models.runs import Parameters, new_run_id
from featurelab.operators.gate import THRESHOLDS
from featurelab.operators.labelled import prepare_labelled
from featurelab.plans.labelled.preparation import save_prepared
from featurelab.plans.labelled.samples import SAMPLE_ID_COL, select_valid_samples
from featurelab.plans.runs.logged import get_gate_failures
from featurelab.plans.training.experiments import run_experiments
from featurelab.schemas import CLASSES
from featurelab.sources import files
from featurelab.sources.appends import validate_label
from featurelab.sources.tables import load_table
from featurelab.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)

MAX_RETRIES = 3


@dataclass(frozen=True)
class StepJournal:
    """Checkpoints each completed step's result in `steps/` and logs failures in `failures/`."""

    spark: SparkSession
    folder: str
    retry_delay_seconds: float

    def run(self, step: str, step_fn: Callable[[], Any]) -> Any:
        """Return the step's checkpointed result, first running it with retries if there is none."""
        checkpoint_path = f"{self.folder}/steps/{step}.json"
        if not files.exists(self.spark, checkpoint_path):
            files.write_json(self.spark, checkpoint_path, self._attempt(step, step_fn))
        return files.read_json(self.spark, checkpoint_path)

    def _attempt(self, step: str, step_fn: Callable[[], Any]) -> Any:
        for attempt in count(1):
            try:
                return step_fn()
            except Exception as error:
                logger.exception("step %s failed on attempt %d", step, attempt)
                entry = {"step": step, "attempt": attempt, "error": repr(error)}
                filename = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{step}.json"
                files.write_json(
                    self.spark, f"{self.folder}/failures/{filename}", entry
                )
                if attempt > MAX_RETRIES:
                    raise
                time.sleep(self.retry_delay_seconds)


def register_run(project: Project, run_id: int, description: str | None = None) -> int:
    """Idempotently register a logged run's model in Staging and return its version."""
    run_summary = project.runs.figures(run_id)
    default_description = (
        f"logistic regression, C={run_summary['reg_c']}, solver {run_summary['solver']}"
    )
    metrics = {name: run_summary[name] for name in THRESHOLDS}
    return project.registry.register(
        run_id, metrics, description or default_description
    )


def run_training_workflow(
    samples_df: DataFrame,
    project: Project,
    execution_id: str,
    parameters: Parameters = Parameters(),
    retry_delay_seconds: float = 0.0,
) -> dict[str, Any]:
    """Train a model on labelled samples and register it in Staging if it passes the quality gate.

    Rerunning with the same `execution_id` resumes after the last completed step and never
    registers a second version. Return the run summary, its gate `failures` and its
    `model_version` (None if it was not registered).
    """
    journal_dir = f"{project.folder}/executions/{validate_label(execution_id)}"
    journal = StepJournal(project.spark, journal_dir, retry_delay_seconds)

    def prepare_data() -> str:
        prepared = prepare_labelled(select_valid_samples(samples_df), [SAMPLE_ID_COL])
        return save_prepared(prepared, project.snapshots)

    def train_model() -> dict[str, Any]:
        [run] = run_experiments(
            project, [parameters], data_version, classes=CLASSES, run_ids=[run_id]
        )
        return run.figures()

    # Checkpoint the run ID first so that a retried step can find its previous attempt's output.
    run_id = journal.run("start", new_run_id)
    data_version = journal.run("prepare", prepare_data)
    run_summary = journal.run("train", train_model)
    failures = journal.run(
        "gate", lambda: get_gate_failures(project.spark, project.folder, run_id)
    )
    model_version = None
    if not failures:
        model_version = journal.run("register", lambda: register_run(project, run_id))
    return {**run_summary, "failures": failures, "model_version": model_version}


def prepare_train_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow against a copy of the registry and return the resulting model versions."""
    project = Project(spark, new_scratch_path(spark, "training-project"))
    project.registry.start_from(load_table(spark, data_dir, "model_versions"))
    result = run_training_workflow(
        load_table(spark, data_dir, "flower_samples"), project, "first"
    )
    is_new = F.col("run_id").eqNullSafe(result["run_id"]).alias("is_new")
    return project.registry.read().select("model_version", "stage", is_new, *THRESHOLDS)
