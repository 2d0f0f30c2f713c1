"""Naive, single-process test oracles for queries not expressible in SQL. They share no code with the library."""

from tests.brute_force.crawl import CrawlOracle
from tests.brute_force.files import FileOracle


class BruteForce(CrawlOracle, FileOracle):
    """Test oracle for one data directory. Each query has a method of the same name that returns its expected rows."""
