SELECT batch_id, count(*) AS n_documents
FROM (SELECT DISTINCT batch_id, host_id FROM topic_samples)
GROUP BY batch_id
