"""Check that the documentation lists every query and CLI command."""

import re
from pathlib import Path

from rowsieve.cli import COMMANDS
from rowsieve.queries import all_queries

REPO_ROOT = Path(__file__).resolve().parents[1]


def test_catalogue_lists_every_query():
    catalogue = (REPO_ROOT / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE) == list(all_queries())


def test_readme_lists_every_command():
    documented_commands = re.findall(
        r"`([a-z-]+)[` ]", (REPO_ROOT / "README.md").read_text()
    )
    assert COMMANDS.keys() <= set(documented_commands)
