-- Bookings whose user or resource is missing, unknown or registered too late.
WITH checked AS (
  SELECT eventId, created, userId,
    CASE WHEN userId IS NULL THEN 'missing'
         WHEN userId NOT IN (SELECT id FROM rental_users WHERE id IS NOT NULL) THEN 'unknown'
         WHEN NOT EXISTS (SELECT 1 FROM rental_users u WHERE u.id = f.userId AND u.created <= f.created) THEN 'late'
    END AS user_problem,
    resourceId,
    CASE WHEN resourceId IS NULL THEN 'missing'
         WHEN resourceId NOT IN (SELECT id FROM rental_resources WHERE id IS NOT NULL) THEN 'unknown'
         WHEN NOT EXISTS (SELECT 1 FROM rental_resources r WHERE r.id = f.resourceId AND r.created <= f.created) THEN 'late'
    END AS resource_problem
  FROM first_delivery f
)
SELECT * FROM checked WHERE user_problem IS NOT NULL OR resource_problem IS NOT NULL
