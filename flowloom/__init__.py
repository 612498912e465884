"""Funnel analytics over real-user monitoring data, on Spark.

Quick start::

    funnel = load_funnel(funnel_steps, category_keywords)
    tables = reconstruct_flows(raw_actions, funnel)
    events = flow_events(raw_actions, funnel)
"""

import sys

from pyspark import cloudpickle

from flowloom.days import TimeRange
from flowloom.funnel import Funnel, Step, Variant
from flowloom.operators.actions import normalize_actions
from flowloom.operators.catalog import load_funnel
from flowloom.operators.reconstruction import (
    FlowTables,
    Reconstruction,
    reconstruct_flows,
)
from flowloom.operators.segmentation import assign_steps
from flowloom.operators.sequential import SequentialMatcher
from flowloom.session import build_session

__all__ = [
    "FlowTables",
    "Funnel",
    "Reconstruction",
    "SequentialMatcher",
    "Step",
    "TimeRange",
    "Variant",
    "assign_steps",
    "build_session",
    "load_funnel",
    "normalize_actions",
    "reconstruct_flows",
]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
