"""Run the pipeline from CSV exports to the summary in resumable stages.

Each stage writes a checkpoint after its output is written. The checkpoint identifies that output
and the stage's dependencies: the export files, the scoring rule and the upstream checkpoint. A
stage counts as complete only while all of these match, so new exports, changed parameters, or an
overwritten or missing output rerun only the affected stages.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from taxotrend.core import files
from taxotrend.plans import detect, ingest
from taxotrend.rules import BY_HOUSE, ScoringRule
from taxotrend.sources import exports
from taxotrend.sources.exports import Dialect
from taxotrend.sources.warehouse import Warehouse

STAGES = ("validate", "rollup", "score", "summarise")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    inputs: str
    run: Callable[[], object]
    identify_output: Callable[[], object]


def run_stages(
    warehouse: Warehouse,
    exports_path: str,
    rule: ScoringRule = BY_HOUSE,
    only: str | None = None,
    dialect: Dialect = Dialect.LINES,
) -> list[str]:
    """Run all incomplete stages, or just the stage named by ``only``, and return their names."""
    if only not in (None, *STAGES):
        raise ValueError(f"Unknown stage {only!r}; the stages are {', '.join(STAGES)}")
    executed_stages, upstream_run_id = [], None
    for name, stage in zip(
        STAGES, _build_stages(warehouse, exports_path, rule, dialect)
    ):
        dependencies = {"inputs": stage.inputs, "upstream": upstream_run_id}
        checkpoint = _read_checkpoint(warehouse, name)
        is_complete = (
            checkpoint.get("basis") == dependencies
            and checkpoint.get("output") == stage.identify_output()
        )
        if name == only or (only is None and not is_complete):
            logger.info("Running stage %s", name)
            # Clear the checkpoint first so it can't stay valid if we fail after changing the output.
            _write_checkpoint(warehouse, name, {})
            stage.run()
            checkpoint = {
                "basis": dependencies,
                "output": stage.identify_output(),
                "run": uuid.uuid4().hex,
            }
            _write_checkpoint(warehouse, name, checkpoint)
            executed_stages.append(name)
        elif not is_complete:
            raise ValueError(f"Stage {only} needs stage {name}, which is not complete")
        if name == only:
            break
        upstream_run_id = checkpoint["run"]
    return executed_stages


def _build_stages(
    warehouse: Warehouse, exports_path: str, rule: ScoringRule, dialect: Dialect
) -> list[_Stage]:
    exports_fingerprint = exports.fingerprint_exports(warehouse.spark, exports_path)

    def write_summary() -> None:
        detect.write_summary(warehouse, detect.read_scores(warehouse, rule), rule)

    def compute_summary_checksum() -> str | None:
        spark = warehouse.spark
        path = warehouse.summary_path(rule)
        if not files.exists(spark, path):
            return None
        return hashlib.sha256(files.read_text(spark, path).encode()).hexdigest()

    return [
        _Stage(
            f"{exports_fingerprint}, {dialect.value}",
            lambda: ingest.load_exports(warehouse, exports_path, dialect),
            lambda: [warehouse.validated.build(), warehouse.rejected_lines.build()],
        ),
        _Stage("", lambda: ingest.build_daily(warehouse), warehouse.daily.build),
        _Stage(
            repr(rule),
            lambda: detect.store_scores(warehouse, rule),
            warehouse.scores(rule).build,
        ),
        _Stage(repr(rule), write_summary, compute_summary_checksum),
    ]


def _read_checkpoint(warehouse: Warehouse, stage: str) -> dict:
    spark = warehouse.spark
    path = _get_checkpoint_path(warehouse, stage)
    return json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}


def _write_checkpoint(warehouse: Warehouse, stage: str, checkpoint: dict) -> None:
    files.write_text(
        warehouse.spark, _get_checkpoint_path(warehouse, stage), json.dumps(checkpoint)
    )


def _get_checkpoint_path(warehouse: Warehouse, stage: str) -> str:
    return warehouse.path(f"receipts/{stage}.json")
