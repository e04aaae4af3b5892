"""End-to-end analyses. Each takes ``(spark, root)``, reads the stored tables
under ``root`` and returns a lazy DataFrame; nothing is collected."""
