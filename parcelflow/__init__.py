"""parcelflow: property assessment and real-estate transaction records turned into
an analysis-ready hedonics dataset, written as Spark DataFrame jobs.

Every public function takes and returns DataFrames (or takes a SparkSession and
paths), so all states run in one distributed plan that Catalyst optimises.
"""

__version__ = "0.1.0"
