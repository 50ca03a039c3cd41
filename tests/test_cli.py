"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from carelens.cli import build_parser
from carelens.jobs import discover_jobs


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
