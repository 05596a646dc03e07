"""Crash-safe publishing of staged files to a live folder."""

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from hashmark.storage import Location

RENAME_THREADS = 32


class Publisher:
    """Publishes staged files into ``target``. Only one writer per target may run at a time.

    Spark writes to a new folder under ``_changes`` next to the target, which is modified only by the
    final renames. These are first recorded in a manifest, so ``recover`` can complete them after an
    interruption. Nothing is deleted: replaced files stay in the change's folder until the storage
    retention policy expires them.
    """

    def __init__(self, target: Location):
        self._target = target
        self._changes = target.parent / "_changes" / target.name
        self._pending = self._changes / "pending.json"

    def new_change(self) -> Location:
        return self._changes / uuid.uuid4().hex

    def publish(
        self,
        change_folder: Location,
        staged_subfolder: str,
        replaces: Sequence[str],
        name: str | None = None,
    ) -> None:
        """Back up the subfolders in ``replaces`` ("" means the whole target), then move the staged files in."""
        manifest = {
            "change": change_folder.name,
            "staged": staged_subfolder,
            "replaces": list(replaces),
            "name": name or change_folder.name,
        }
        temp_manifest_file = change_folder / "note.json"
        temp_manifest_file.write_text(json.dumps(manifest))
        temp_manifest_file.move_to(self._pending)
        self.recover()

    def recover(self) -> None:
        """Complete the pending change, if any. Every step is idempotent."""
        if not self._pending.exists():
            return
        manifest = json.loads(self._pending.read_text())
        change_folder = self._changes / manifest["change"]
        for folder in manifest["replaces"]:
            _back_up_live_files(
                self._target / folder, change_folder / "replaced" / folder
            )
        if (change_folder / manifest["staged"]).exists():
            _merge_directories(change_folder / manifest["staged"], self._target)
        self._target.make_folder()
        self._pending.move_to(self._receipt(manifest["name"]))

    def has_published(self, name: str) -> bool:
        return self._receipt(name).exists()

    def _receipt(self, name: str) -> Location:
        return self._changes / "published" / f"{name}.json"


def _back_up_live_files(live: Location, backup: Location) -> None:
    """Move ``live`` to ``backup``. If ``backup`` exists, even empty, any files in ``live`` are new and must stay."""
    if backup.exists():
        return
    if live.exists():
        live.move_to(backup)
    else:
        backup.make_folder()


def _merge_directories(source: Location, target: Location) -> None:
    """Recursively merge ``source`` into ``target`` in parallel. Folders missing from the target are moved whole."""

    def move_or_list_children(
        source: Location, target: Location
    ) -> list[tuple[Location, Location]]:
        if target.exists():
            return [(child, target / child.name) for child in source.children()]
        source.move_to(target)
        return []

    pending = move_or_list_children(source, target)
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        while pending:
            pending = [
                move
                for moves in pool.map(move_or_list_children, *zip(*pending))
                for move in moves
            ]
