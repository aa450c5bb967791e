SELECT source_id, source_name, author, title, description, url, publishedAt, ingestion_timestamp, category, trusted_timestamp, y, d FROM trusted_articles
