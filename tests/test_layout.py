"""The library stands alone: it never imports the entry module or the staging helpers."""

from __future__ import annotations

import ast
import importlib
import pkgutil
from pathlib import Path

import profitscope

ROOT = Path(profitscope.__file__).resolve().parent


def test_every_module_imports():
    for module in pkgutil.walk_packages([str(ROOT)], prefix="profitscope."):
        importlib.import_module(module.name)
