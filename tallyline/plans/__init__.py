"""Batch jobs, organized into one subpackage per topic.

Each subpackage defines its entry points in ``jobs``. They take a SparkSession and a data directory
(see `tallyline.sources.dataset`) and return a DataFrame. Jobs that write output also take a
`work_dir`, which defaults to scratch space. The other modules implement the logic as DataFrame
transformations, and the ``.sql`` files are independent reference implementations for the tests.
"""
