-- Every message of the feed once.
exams AS (
    SELECT DISTINCT ON (exam_id, revision) {exam_id: exam_id, revision: revision} AS id, *
    FROM exam_feed
)
