"""Tests for the CLI and its configuration."""

import json

import pytest
from rowferry.cli import main
from tests.stock_rows import line

KEY_VALUE_SCHEMA = "k int, v string"
ROWS = [(1, "a"), (2, "two\nlines"), (3, None)]


def test_prints_usage_without_arguments(capsys):
    assert main([]) == 0
    assert "sync-table" in capsys.readouterr().out
