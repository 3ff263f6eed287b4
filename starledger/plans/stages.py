"""Checkpointed builds that can resume after an interruption without rerunning completed stages."""

import logging
from collections.abc import Callable, Mapping

from starledger.sources import files
from starledger.sources.rewrite import finish_interrupted_rewrite
from starledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], object]]
_PROGRESS_FILE = "build.json"


def run_stages(
    warehouse: Warehouse, stages: Stages, parameters: str, resume: bool
) -> dict[str, str]:
    """Run named stages in order and return each stage's status, ``built`` or ``reused``.

    Progress is checkpointed in the warehouse after each stage. When resuming, completed stages are
    skipped if the stage names and ``parameters`` match the interrupted build. Every stage must
    fully overwrite its output, so that a partially written table is replaced on retry.
    """
    spark = warehouse.spark
    checkpoint_path = warehouse.state_path(_PROGRESS_FILE)
    build_config = {"stages": list(stages), "parameters": parameters}
    checkpoint = files.read_record(spark, checkpoint_path)
    completed_stages = (
        checkpoint["complete"]
        if resume and checkpoint.get("build") == build_config
        else []
    )
    statuses = {
        name: "reused" if name in completed_stages else "built" for name in stages
    }

    finish_interrupted_rewrite(warehouse)
    files.write_record(
        spark, checkpoint_path, {"build": build_config, "complete": completed_stages}
    )
    for name, stage in stages.items():
        if name not in completed_stages:
            stage()
            completed_stages.append(name)
            files.write_record(
                spark,
                checkpoint_path,
                {"build": build_config, "complete": completed_stages},
            )
        log.info("stage %s %s", name, statuses[name])
    return statuses
