import os
import sys

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(HERE))
sys.path.insert(0, HERE)

from sparkfixtures import data_dir, sf001, sf01, spark

__all__ = ["data_dir", "sf001", "sf01", "spark"]
