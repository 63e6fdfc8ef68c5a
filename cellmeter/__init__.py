"""Mobile network usage analytics on Apache Spark.

Call, SMS, data session, recharge and activation events arrive as JSON messages on a topic. They are
aggregated per minute in a stream, rolled up daily, validated, and used for reporting and modelling.

``functions``  column expressions
``operators``  DataFrame-to-DataFrame transformations
``models``     churn, fraud, load and usage models
``sources``    topic and table connectors for Parquet, JDBC and Kafka
``jobs``       batch jobs that maintain tables
``streaming``  Structured Streaming jobs
``plans``      predefined queries over a directory of tables
``cli``        command-line interface
``llm``        optional, standalone text corpus preparation for language models
"""

__version__ = "0.2.0"
