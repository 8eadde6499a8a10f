"""Public-transport ridership on Spark: load validation files with schema drift into a star schema."""

__version__ = "0.1.0"
