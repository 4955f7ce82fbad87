SELECT id, tenant, name, email, age, created FROM rental_users WHERE id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY created DESC, email DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST,
           tenant DESC NULLS LAST) = 1
