"""Objects that outlive a task in its Python worker process.

The package's functions reach the workers by value, so their module globals are
new in every task.  What later tasks of the same process can use again is kept
under a module of its own instead.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

_NAME = "feedlake_worker_state"


def kept_in_process(name: str, make: Callable[[], Any]) -> Any:
    """The object of this name; made on first use in this process."""
    state = sys.modules.setdefault(_NAME, types.ModuleType(_NAME)).__dict__
    if name not in state:
        state[name] = make()
    return state[name]
