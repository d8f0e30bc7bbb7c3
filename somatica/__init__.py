"""Spark-native analytics for somatic tumour mutations.

The package ingests mutation exports and variant-call text into a mutation
store, annotates every mutation by joining it to genomic tracks, collapses the
annotations into one profile per donor, and trains and evaluates classifiers
on those profiles with Spark MLlib.  Every step is a DataFrame transformation
that Spark plans, partitions and shuffles; only vocabularies and fitted
statistics ever reach the driver.

Layout:

* ``sources``   -- readers and writers for the raw shapes (export rows, VCF
  text, BED/WIG tracks, FASTA genome, score tracks, pathway records).
* ``functions`` -- reusable Column expressions (chromosome names, stable ids,
  mutation classes, protein residue classes, text formatting).
* ``operators`` -- DataFrame -> DataFrame building blocks (interval joins,
  annotations, encoders, quantiles, sampling, models, evaluation).
* ``plans``     -- end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming variants of the stateless parsers.
"""

__version__ = "0.1.0"
