"""Objects that live as long as a Python worker, for the tasks it runs one after another.

Task code is shipped by value, so its own module variables start anew with
every task. A tokenizer and the words it has met are worth keeping.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

from gridcast.functions.shipping import ship_by_value

ship_by_value(__name__)


def kept(kind: str, key: object, build: Callable):
    """The worker's object of this kind, built anew if ``key`` differs from that of the last one."""
    held = vars(sys.modules.setdefault("gridcast_worker_memory", ModuleType("gridcast_worker_memory")))
    if held.get(kind, (None, None))[0] != key:
        held[kind] = (key, build())
    return held[kind][1]
