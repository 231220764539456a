"""Command-line interface. Exits with 1 if a job ran and found problems, or 2 if it could not run."""

import argparse
import sys
import traceback
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from sponsorscope.cli import ask, build, publish, stream, upkeep
from sponsorscope.errors import SponsorscopeError
from sponsorscope.session import start_session
from sponsorscope.storage.scratch import scratch_scope
