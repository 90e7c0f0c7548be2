"""Models and jobs: staging, enrichment, marts, analytics, checks and builds.

Functions named ``*_job`` take ``(spark, base_dir)``, read the landing tables
under ``base_dir`` and return the job's result as a lazy DataFrame (or, for
jobs that store tables, the stored result read back).
"""
