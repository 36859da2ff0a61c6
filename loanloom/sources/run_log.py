"""Track the runs that write to a store and their final states."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from loanloom.snapshots import Snapshots
from loanloom.sources.files import Folder

RUNS_LOG = "_runs"
PURGE = "purge"


@dataclass(frozen=True)
class Run:
    """A run log entry. ``state`` is ``open`` while the run is in progress or after it was interrupted.

    The final state is ``finished``, ``resumed`` (later runs completed its snapshots) or ``abandoned``.
    ``rules`` holds the run's cleaning options, and ``plan`` holds anything else needed to restart it.
    """

    number: int
    state: str
    snapshots: tuple[date, ...]
    kind: str = "backfill"
    rules: dict = field(default_factory=dict)
    plan: list | None = None


class RunLog:
    def __init__(self, root: Folder) -> None:
        self._root = root

    def start(
        self,
        kind: str,
        snapshots: Snapshots,
        rules: Mapping | None = None,
        plan: list | None = None,
    ) -> int:
        """Log a new run and return its number, which is recorded in the marker of each partition it writes."""
        entry = {
            "kind": kind,
            "snapshots": list(map(str, snapshots)),
            "rules": dict(rules or {}),
            "plan": plan,
        }
        return self._root.append_to_log(RUNS_LOG, entry)

    def end(self, number: int, state: str) -> None:
        if not self._root.glob(f"{RUNS_LOG}/ended/{number}.*"):
            self._root.touch(f"{RUNS_LOG}/ended/{number}.{state}")

    def all(self) -> list[Run]:
        """Return all runs, oldest first."""
        final_states = dict(
            name.split("/")[-1].split(".")
            for name in self._root.glob(f"{RUNS_LOG}/ended/[0-9]*")
        )
        runs = []
        for number, entry in enumerate(self._root.read_log(RUNS_LOG), start=1):
            snapshots = tuple(map(date.fromisoformat, entry.pop("snapshots")))
            runs.append(
                Run(number, final_states.get(str(number), "open"), snapshots, **entry)
            )
        return runs

    def open(self) -> list[Run]:
        return [run for run in self.all() if run.state == "open"]
