"""Shared command-line handling for the stand-alone jobs."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from doclens.session import build_session


def parser(description: str) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                   help="extra Spark setting, repeatable")
    return p


def session(args: argparse.Namespace, app_name: str) -> SparkSession:
    conf = dict(item.split("=", 1) for item in args.conf)
    return build_session(args.master, app_name, conf)
