"""Run a tallyhouse job. Under spark-submit, the session inherits the cluster configuration."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.cli import analysis, loads, streams, upkeep
from tallyhouse.cli.command import Command
from tallyhouse.sources.scratch import temporary_scratch

COMMANDS = {
    member.name: member
    for module in (loads, streams, upkeep, analysis)
    for member in vars(module).values()
    if isinstance(member, Command)
}
