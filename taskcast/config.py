"""Constants shared by every job: clock, windows, status sets, feature layout.

All values are defaults. Extraction, scoring and model-check jobs take their
window or ``as_of`` as a parameter; other reports use these.
"""

from __future__ import annotations

from dataclasses import dataclass

# Jobs evaluate time windows against one fixed instant, epoch milliseconds UTC
# (2027-01-01T00:00:00Z), instead of the wall clock, so reruns are repeatable.
AS_OF_MS = 1798761600000
DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS

# Statuses of a finished task, and of a task that will never finish. A task is
# "open" when its status is not null and not in CLOSED_STATUSES (a deny list,
# so 'failed', 'DONE' and 'done ' count as open).
COMPLETED_STATUSES = ("done", "finished")
CLOSED_STATUSES = ("aborted", "done", "finished", "obsolete")

# Only these task families are modelled (case-sensitive name prefixes).
NAME_PREFIXES = ("data", "mc")

# Analysis tasks in the run table start with these prefixes.
ANALYSIS_PREFIXES = ("user.", "group.")

# JSON keys of task_parameters read by the jobs, with the output column each
# one becomes. Order is the order of the scoring-set columns.
PARAMETER_KEYS = (
    ("taskname", "taskName"),
    ("username", "userName"),
    ("workinggroup", "workingGroup"),
    ("prodsourcelabel", "prodSourceLabel"),
    ("processingtype", "processingType"),
    ("architecture", "architecture"),
    ("transpath", "transPath"),
    ("transuses", "transUses"),
    ("corecount", "coreCount"),
    ("ramcount", "ramCount"),
    ("ramunit", "ramUnit"),
    ("priority", "taskPriority"),
)

# The 14 model features in vector-slot order. corecount looks numeric but is
# categorical; outputformats is the whole comma-joined text, never split.
FEATURES = (
    "project",
    "productionstep",
    "username",
    "workinggroup",
    "prodsourcelabel",
    "processingtype",
    "architecture",
    "transpath",
    "transuses",
    "corecount",
    "ramcount",
    "ramunit",
    "priority",
    "outputformats",
)
NUMERIC_FEATURES = ("ramcount", "priority")
CATEGORICAL_FEATURES = tuple(f for f in FEATURES if f not in NUMERIC_FEATURES)


@dataclass(frozen=True)
class Window:
    """A trailing time window: as_of-(days+offset) days <= t < as_of-offset days."""

    days: int
    offset: int = 0
    as_of: int = AS_OF_MS

    @property
    def lo(self) -> int:
        return self.as_of - (self.days + self.offset) * DAY_MS

    @property
    def hi(self) -> int:
        return self.as_of - self.offset * DAY_MS


# Default windows of the four extraction recipes.
THRESHOLD_WINDOW = Window(180)
TRAINING_WINDOW = Window(180)
TEST_WINDOW = Window(90)
SCORING_WINDOW = Window(1)
BACKTEST_WINDOW = Window(14, 14)


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings of the default duration model.

    ``max_memory_mb`` and ``cache_node_ids`` only change how training runs,
    not the trees: a larger statistics budget lets one pass split more of the
    75 trees' nodes, and cached node ids spare shipping the trees to tasks.
    """

    num_trees: int = 75
    max_depth: int = 8
    max_bins: int = 300
    seed: int = 42
    max_memory_mb: int = 1024
    cache_node_ids: bool = True


@dataclass(frozen=True)
class BoostedParams:
    """Gradient-boosted-trees settings of the alternative duration model."""

    max_iter: int = 200
    max_depth: int = 8
    max_bins: int = 300
    step_size: float = 0.1
    seed: int = 42
